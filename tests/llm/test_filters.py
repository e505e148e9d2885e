"""Repetition rules, personal data and quality scores against plain versions."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np

from encore.llm.private_data import (all_spans, learn_span_model, luhn
                                     )
from encore.llm.quality_model import  fit_machine, inputs_of
from encore.llm.repetition import RepetitionLimits, measure
from encore.llm.words import words


def repeats_by_comparison(text: str) -> tuple[int, int]:
    """Words in windows of eight that occur twice, and the longest repeat of at least eight words."""
    found, places, covered, longest = words(text), defaultdict(list), set(), 0
    for i in range(len(found) - 7):
        places[tuple(found[i:i + 8])].append(i)
    for starts in places.values():
        for i in starts if len(starts) > 1 else []:
            covered.update(range(i, i + 8))
            for j in starts:
                n = 0
                while i < j and j + n < len(found) and found[i + n] == found[j + n]:
                    n += 1
                longest = max(longest, n)
    return len(covered), longest


def test_repeats_equal_a_comparison_of_all_places():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab c d e".split(), k=rng.randint(0, 60))) for _ in range(200)]
    texts += ["a " * 50, "", "x", " ".join(map(str, range(40))) * 2]
    found = measure(texts, RepetitionLimits())
    for i, text in enumerate(texts):
        assert (found["n_repeat_words"][i], found["longest_repeat"][i]) == repeats_by_comparison(text)


def test_a_long_text_that_repeats_itself_needs_little_memory():
    rng = random.Random(8)
    half = " ".join(str(rng.randrange(5000)) for _ in range(200_000))
    text = f"{half} {half}"
    tracemalloc.start()
    found = measure([text], RepetitionLimits())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["longest_repeat"][0] == 200_000 and most < 32 * len(text)


def spans_by_patterns(text: str) -> list[tuple[int, int, int]]:
    def digits(m: re.Match) -> str:
        return re.sub(r"[^0-9]", "", m[0])

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def marked_texts(n: int, seed: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up texts with the places of their made-up personal data, among numbers that are none."""
    rng = random.Random(seed)

    def number(form: str) -> str:
        return "".join(rng.choice("23456789") if c == "9" else c for c in form)

    def card(joint: str) -> str:
        start = "4" + number("9" * 14)
        digits = next(start + d for d in "0123456789" if luhn(start + d))
        return joint.join(digits[i:i + 4] for i in range(0, 16, 4))

    def octets(joint: str) -> str:
        return joint.join(str(rng.randint(1, 255)) for _ in range(4))

    def name() -> str:
        return "".join(rng.choices("aeiourstln", k=6))

    makers = [
        (0, "write to", lambda: f"{name()}@{name()}.com"), (0, "write to", lambda: f"{name()} (at) {name()} (dot) com"),
        (0, "email", lambda: f"{name()} at {name()} dot org"), (1, "from host", lambda: octets(".")), (1, "from host", lambda: octets("[.]")),
        (2, "paid by card", lambda: card(" ")), (2, "paid by card", lambda: card("")),
        (3, "please call", lambda: number("+1 (999) 999-9999")), (3, "please call", lambda: number("(999) 999-9999")),
        (3, "phone", lambda: number("999-999-9999")),
        (None, "order", lambda: number("9999 9999 9999 999")), (None, "isbn", lambda: number("999-9-99-999999-9")),
        (None, "tracking id", lambda: number("9999999999999")), (None, "total score", lambda: number("99/99 999-999")),
        (None, "we met at", lambda: f"{name()}. {name()}"),
    ]
    texts = []
    for _ in range(n):
        text, marked = name(), []
        for kind, lead, make in rng.sample(makers, 4):
            text += f" {name()} {lead} "
            body = make()
            if kind is not None:
                marked.append((len(text), kind, len(text) + len(body)))
            text += f"{body} {name()} {name()} {name()} {name()} {name()}."
        texts.append((text, marked))
    return texts


def test_added_spans_raise_recall_and_stay_precise(spark):
    train = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(marked_texts(1500, 1))], "doc_id long, text string")
    model = learn_span_model(train)
    true, strict, found = set(), set(), set()
    for i, (text, marked) in enumerate(marked_texts(500, 2)):
        base, spans = all_spans(text, model)
        true.update((i, *s) for s in marked)
        strict.update((i, *s) for s in base)
        found.update((i, *s) for s in spans)
    added = found - strict
    figures = {"strict recall": len(strict & true) / len(true), "recall": len(found & true) / len(true),
               "strict precision": len(strict & true) / len(strict), "added precision": len(added & true) / len(added)}
    assert figures["strict recall"] < 0.6 and figures["recall"] > 0.9, figures
    assert figures["strict precision"] > 0.9 and figures["added precision"] > 0.9, figures


def test_interactions_tell_apart_what_single_words_cannot():
    """A text is good if it has both or neither of two words, which no sum of single weights expresses."""
    rng = random.Random(3)
    choices = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1200)]
    made_up = [" ".join(["left" if a else "west", "right" if b else "east"]) for a, b in choices]
    labels = np.array([a == b for a, b in choices], dtype=np.float32)
    samples = [(inputs_of(made_up[i:i + 50]), labels[i:i + 50]) for i in range(0, 1000, 50)]
    machine = fit_machine(samples, passes=60)
    held_out = inputs_of(made_up[1000:])
    assert np.mean((machine.scores(held_out) >= 0.5) == labels[1000:]) > 0.95
    machine.vectors[:] = 0
    assert np.mean((machine.scores(held_out) >= 0.5) == labels[1000:]) < 0.8
