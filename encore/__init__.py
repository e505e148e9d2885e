"""encore: analytics and batch state transitions for crowd-voted listening sessions, on Spark.

Hosts open listening sessions, guests queue songs and vote, and the top-voted song plays next.
This package computes the leaderboards, per-session and per-user statistics, vote-ranked queues and
next-track choices over all sessions at once; applies sign-ups, enqueues, votes and playback ticks as
deterministic batch transforms with data-quality checks; and keeps tallies and playback state
current with Structured Streaming. Everything is expressed with the DataFrame API.

Layout:
    sources    typed reads and writes of the operational tables, request logs and search payloads
    functions  column expressions (code normalisation, rounding, clock labels)
    operators  DataFrame -> DataFrame building blocks (lookups, boards, reports, checks, ingest, playback)
    plans      runnable jobs: (spark, data_dir) -> DataFrame, writing new table versions where needed
    streaming  Structured Streaming versions of vote intake, tallies, board, request ingest and playback
"""

__version__ = "0.1.0"
