"""Prepared rows for any of the nine tables, checked against every rule before they are added.

Each row gets the first rule that it breaks, so an operator can mend it and send it again. Rejected rows
claim no key: a mended row that follows a faulty one is accepted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import fold_name
from encore.operators.quality import DEFAULT_TIMES, DEFAULT_VALUES, domain_checks
from encore.operators.sequencing import max_value, sequence
from encore.sources.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED, TABLE_SCHEMAS, UNIQUE_KEYS
from encore.sources.tables import Tables


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _key(table: str) -> list[str]:
    """The key that new rows can clash in. Provider tokens have only their user; other ids are assigned."""
    return next((columns for name, columns in UNIQUE_KEYS.values() if name == table), [PRIMARY_KEYS[table]])


def _new_rows(rows: DataFrame, table: str, as_of) -> DataFrame:
    """The rows that name ``table``, with its columns and their defaults."""
    schema = TABLE_SCHEMAS[table]
    own = rows.where(F.col("table_name") == table).select(
        "import_id", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in rows.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in rows.columns])
    defaults = {c: F.lit(as_of) for c in DEFAULT_TIMES[table]} | {c: F.lit(v) for c, v in DEFAULT_VALUES.get(table, {}).items()}
    return own.withColumns({c: F.coalesce(F.col(c), v.cast(schema[c].dataType)) for c, v in defaults.items()})


def import_table(t: Tables, rows: DataFrame, table: str, as_of) -> DataFrame:
    """New rows of one table with ``outcome`` and, where loaded, their new id.

    Outcomes, first failing: required, length, domain, reference, duplicate, else loaded.
    """
    id_column, key = PRIMARY_KEYS[table], _key(table)
    assigned = table != "provider_tokens"
    new = _new_rows(rows, table, as_of)
    missing = _any([F.col(c).isNull() for c in REQUIRED[table] if c != id_column or not assigned])
    too_long = _any([F.length(c) > n for c, n in LENGTH_LIMITS[table].items()])
    out_of_domain = _any([~condition for name, _, condition in domain_checks() if name == table])
    for i, (_, column, parent, parent_column) in enumerate(f for f in FOREIGN_KEYS if f[0] == table):
        known = t.stored(parent).select(F.col(parent_column).alias(column)).distinct().withColumn(f"_known_{i}", F.lit(True))
        new = new.join(known, column, "left")
    unknown = _any([F.col(f"_known_{i}").isNull() & F.col(f[1]).isNotNull()
                    for i, f in enumerate(f for f in FOREIGN_KEYS if f[0] == table)])
    folded = [fold_name(c) if c == "username" else F.col(c) for c in key]
    names = [f"_key_{i}" for i in range(len(key))]
    stored = (t.stored(table).select(*[c.alias(n) for c, n in zip(folded, names)]).distinct()
              .withColumn("_stored", F.lit(True)))
    new = (new.withColumns(dict(zip(names, folded))).join(stored, names, "left")
           .withColumn("_fault", F.when(missing, "required").when(too_long, "length").when(out_of_domain, "domain")
                       .when(unknown, "reference").when(F.col("_stored"), "duplicate")))
    # Only rows without a fault claim their key; the first of them has it.
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    first = new.where(F.col("_fault").isNull() & complete).groupBy(*names).agg(F.min("import_id").alias("_first"))
    new = new.join(first, names, "left").withColumn("outcome", F.coalesce(
        "_fault", F.when(F.col("import_id") > F.col("_first"), "duplicate"), F.lit("loaded")))
    new = new.select("import_id", "outcome", *TABLE_SCHEMAS[table].fieldNames())
    if not assigned:
        return new
    loaded = sequence(new.where("outcome = 'loaded'").select("import_id"), [], [F.col("import_id").asc()],
                      [F.floor(F.col("import_id") / 1_000_000)], out="_number")
    top = max_value(t.stored(table), id_column)
    return (new.join(loaded, "import_id", "left").withColumn(id_column, F.col("_number") + F.lit(top)).drop("_number")
            .select("import_id", "outcome", *TABLE_SCHEMAS[table].fieldNames()))


def import_report(rows: DataFrame, imported: dict[str, DataFrame]) -> DataFrame:
    """import_id, table_name, outcome, new_id and batch_ok of every row; ``imported`` is by table."""
    judged = reduce(DataFrame.unionByName, [
        df.select("import_id", "outcome", F.when(F.col("outcome") == "loaded", F.col(PRIMARY_KEYS[table])).alias("new_id"))
        for table, df in imported.items()])
    report = (rows.select("import_id", "table_name").join(judged, "import_id", "left")
              .withColumn("outcome", F.coalesce("outcome", F.lit("unknown_table"))))
    batches = report.groupBy("table_name").agg(F.min(F.col("outcome") == "loaded").alias("batch_ok"))
    return (report.join(batches.withColumnRenamed("table_name", "_table"), F.col("table_name").eqNullSafe(F.col("_table")))
            .select("import_id", "table_name", "outcome", "new_id", "batch_ok"))
