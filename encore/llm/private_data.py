"""Personal data in text, found by a span classifier that is learned without marked examples.

Strict patterns find certain cases: e-mail addresses, IP addresses, payment cards and phone numbers. A
looser pattern per kind also proposes spans that the strict ones miss (a phone number without a plus
sign, an address with a spelled-out at sign). On each span several labelers vote yes, no or nothing:
its form, its checksum, the words around it and lists of known endings and prefixes.
Expectation-maximisation turns the votes into each labeler's reliability and a probability per span.

The final classifier learns these probabilities from what a span looks like and the words beside it, so it
also decides where labelers are silent. Proposed spans that it accepts are added to the strict ones.

The votes of all spans count: their combinations are a table of bounded size, whatever the corpus. The
classifier is fitted on a bounded sample of different spans of each kind.
"""

from __future__ import annotations

import hashlib
import heapq
import ipaddress
import posixpath
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.words import chunks, in_small_batches, texts, with_column
from encore.session import new_run_dir
from encore.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits, which the lookbehind says to keep the search linear.
NUMBER = re.compile(r"(?<![0-9])[0-9]+(?:[\x20.-]?[0-9]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_EMAIL = re.compile(
    r"(?<![\w.])[\w.+-]{1,64}(?: ?(?:\(at\)|\[at\]) ?| at )[\w-]{1,64}(?:(?: ?(?:\(dot\)|\[dot\]) ?| dot |\.)[A-Za-z]{2,10})+")
LOOSE_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)) ?[0-9]{1,3}){3}(?![\w.])")
LONG_IP = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:{1,2}){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
LOOSE_CARD = re.compile(r"(?<![\w.-])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3}(?:[\x20-][0-9]{1,3})?)(?![\w-])")
LOOSE_PHONE = re.compile(
    r"(?<![\w+.-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![\w-])")

Span = tuple[int, int, int]  # start, number of the kind, end

CONTEXT = {  # words that often stand beside each kind, in English, German, French and Spanish
    "email": ("mail", "email", "contact", "write", "reach", "inbox", "correo", "escriba", "courriel", "écrire", "kontakt", "schreiben",
              "adresse", "address"),
    "ip": ("ip", "host", "server", "address", "client", "login", "gateway", "subnet", "router", "serveur", "servidor", "adresse", "rechner"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "carte", "tarjeta", "karte", "kreditkarte", "payment", "paid", "billing",
             "crédito", "bancaire"),
    "phone": ("phone", "call", "tel", "telephone", "mobile", "cell", "fax", "text", "telefon", "anrufen", "handy", "teléfono", "llame",
              "móvil", "téléphone", "appelez", "whatsapp"),
}
AGAINST = ("version", "isbn", "issn", "order", "page", "figure", "date", "id", "score", "total", "invoice", "tracking", "serial", "part",
           "section", "table", "bestellung", "seite", "pedido", "página", "commande")
ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "io", "dev", "app", "me", "tv", "co", "ai", "de", "at", "ch", "fr",
           "be", "nl", "lu", "es", "pt", "it", "uk", "ie", "eu", "se", "no", "dk", "fi", "pl", "cz", "gr", "ru", "ua", "tr", "in", "cn", "jp",
           "kr", "au", "nz", "ca", "us", "mx", "br", "ar", "cl", "za", "example")
CARD_PREFIXES = ("34", "37", "30", "36", "38", "35", "4", "22", "23", "24", "25", "26", "27", "51", "52", "53", "54", "55", "6011", "62", "65")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_address(text: str) -> bool:
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first. Looking back from each at sign keeps the search linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Certain cases of all kinds, by start and then kind."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    numbers = NUMBER.search(text)
    if numbers:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text, numbers.start())
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text, numbers.start()):
            digits = digits_of(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, strict: list[Span]) -> list[Span]:
    """Further spans by the loose patterns that touch no strict one and no other proposal."""
    found = []
    if "at" in text and re.search(r"\(at\)|\[at\]| dot | at [\w-]+\.", text):
        found += [(m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text)]
    if any(dot in text for dot in ("[.]", "(.)", "[dot]", "(dot)")):
        found += [(m.start(), 1, m.end()) for m in LOOSE_IP.finditer(text)]
    if "::" in text or text.count(":") >= 7:
        found += [(m.start(), 1, m.end()) for m in LONG_IP.finditer(text) if is_address(m[0])]
    numbers = NUMBER.search(text)
    if numbers:
        found += [(m.start(), 2, m.end()) for m in LOOSE_CARD.finditer(text)]
        found += [(m.start(), 3, m.end()) for m in LOOSE_PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    kept, last, i = [], -1, 0
    for span in sorted(found):
        while i < len(strict) and strict[i][2] <= span[0]:
            i += 1
        if span[0] >= last and (i == len(strict) or strict[i][0] >= span[2]):
            kept.append(span)
            last = span[2]
    return kept


def beside(text: str, span: Span) -> tuple[list[str], list[str]]:
    """The words shortly before and after a span, in lower case."""
    return (re.findall(r"[^\W\d_]+", text[max(0, span[0] - 40):span[0]].lower()),
            re.findall(r"[^\W\d_]+", text[span[2]:span[2] + 20].lower()))


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """What each labeler says about a span: 1 yes, 0 no, -1 nothing."""
    start, kind, end = span
    body = text[start:end]
    digits = digits_of(body)
    around = sum(beside(text, span), [])
    form = 1 if strict else (0 if kind != 3 or not 9 <= len(digits) <= 15 else -1)
    near = 1 if any(w in CONTEXT[KINDS[kind]] for w in around) else -1
    against = 0 if any(w in AGAINST for w in around) else -1
    if kind == 0:
        known = int(re.split(r"[.\s()\[\]]+", body.lower())[-1] in ENDINGS)
        shape = int(bool(re.search(r"@|\(at\)|\[at\]", body)))
    elif kind == 1:
        known = 0 if digits[:1] == "0" else -1
        shape = int(is_address(body if ":" in body else ".".join(re.findall("[0-9]+", body))))
    elif kind == 2:
        known = int(digits.startswith(CARD_PREFIXES))
        shape = int(luhn(digits))
    else:
        known = 1 if body[0] in "+(0" else -1
        groups = re.findall("[0-9]+", body)
        mixed = len(set(re.findall(r"[\x20./-]", body))) > 2
        shape = 0 if mixed else 1 if len(groups[-1]) >= 4 or all(len(g) == 2 for g in groups[1:]) else -1
    return form, near, against, known, shape


N_WEIGHTS = 1 << 16  # so many that rare words hardly share a place with telling ones
N_FEATURES = 16


def features(text: str, span: Span) -> list[int]:
    """What a span looks like and the words beside it, each hashed to a place among the weights; place 0 stands for none."""
    start, kind, end = span
    body = text[start:end]
    digits = digits_of(body)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", body))
    before, after = beside(text, span)
    seen = ["", f"shape {shape[:40]}", f"runs {re.sub('9+', '9', shape)[:40]}", f"start {shape[:2]}", f"digits {len(digits)}",
            f"sum {len(digits) > 11 and luhn(digits)}", f"first {digits[:1]}", f"last {re.split(r'[^a-z]+', body.lower())[-1]}",
            *(f"before {w}" for w in before[-4:]), *(f"after {w}" for w in after[:2])]
    found = [1 + zlib.crc32(f"{KINDS[kind]} {x}".encode()) % (N_WEIGHTS - 1) for x in seen]
    return found + [0] * (N_FEATURES - len(found))


@dataclass(frozen=True)
class SpanModel:
    """The labelers' ``reliability`` and the ``weights`` of the classifier. Without training it adds no span."""

    weights: np.ndarray
    reliability: np.ndarray

    def accepts(self, text: str, span: Span) -> bool:
        return float(self.weights[features(text, span)].sum()) > 0


def weigh_votes(kinds: np.ndarray, vote: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Each labeler's reliability, and for each counted combination of votes the chance that its spans are true.

    A labeler is right with the same chance on true and false spans. Chances start at 0.8 and are smoothed.
    Strict and proposed spans of a kind each have their own share of true ones.
    """
    groups, n_groups = 2 * kinds + (vote[:, 0] == 1), 2 * len(KINDS)
    right = np.full(vote.shape[1], 0.8)
    cast, yes = vote >= 0, vote == 1
    prior = np.full(n_groups, 0.5)
    chance = np.zeros(len(counts))
    for _ in range(rounds):
        odds = np.log(right / (1 - right))
        score = (np.where(yes, 1, -1) * cast) @ odds + np.log(prior / (1 - prior))[groups]
        chance = 1 / (1 + np.exp(-score))
        agreed = np.where(yes, chance[:, None], 1 - chance[:, None]) * cast * counts[:, None]
        right = np.clip((agreed.sum(0) + 8) / ((cast * counts[:, None]).sum(0) + 10), 0.55, 0.99)
        total = np.bincount(groups, counts, n_groups)
        prior = np.clip((np.bincount(groups, counts * chance, n_groups) + 1) / (total + 2), 0.05, 0.95)
    return right, chance


def fit_classifier(places: np.ndarray, chance: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic classifier whose scores come near ``chance`` for rows of feature places."""
    weights, pace = np.zeros(N_WEIGHTS), np.full(N_WEIGHTS, 1e-3)
    for _ in range(steps if len(places) else 0):
        error = 1 / (1 + np.exp(-weights[places].sum(1))) - chance
        slope = np.bincount(places.ravel(), np.repeat(error, places.shape[1]), N_WEIGHTS) + 0.01 * weights
        slope[0] = 0
        pace += slope ** 2
        weights = weights - 0.3 * slope / np.sqrt(pace)
    return weights


def learn_span_model(documents: DataFrame, sample: int = 2000) -> SpanModel:
    """Learn from every span of every text in ``documents``, in one pass.

    All votes are counted. The classifier is fitted on at most ``sample`` spans that differ in form or
    surroundings for each kind, strict and proposed ones apart: those with the smallest hashes.
    """
    names = [f"v{i}" for i in range(5)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, int] = {}
        chosen: dict[tuple, dict[int, tuple]] = {}
        for batch in chunks(batches):
            for text in texts(batch):
                strict = strict_spans(text)
                for spans, certain in ((strict, True), (proposed_spans(text, strict), False)):
                    for span in spans:
                        key = (span[1], *votes(text, span, certain))
                        seen[key] = seen.get(key, 0) + 1
                        group = chosen.setdefault((span[1], certain), {})
                        around = text[max(0, span[0] - 40):span[2] + 20]
                        group[int.from_bytes(hashlib.blake2b(around.encode("utf-8", "replace"), digest_size=7).digest())] = (
                            key, features(text, span))
                        if len(group) >= 2 * sample:
                            chosen[span[1], certain] = {h: group[h] for h in heapq.nsmallest(sample, group)}
        rows = [(*key, n, None, None, None) for key, n in seen.items()]
        rows += [(*key, 0, certain, h, places) for (_, certain), group in chosen.items() for h, (key, places) in group.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] * 6 + [pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int32())])],
                names=["kind", *names, "n", "certain", "hash", "places"])

    schema = ", ".join(f"{c} int" for c in ["kind", *names]) + ", n long, certain boolean, hash long, places array<int>"
    found = materialize(in_small_batches(documents).select("text").mapInArrow(run, schema),
                        posixpath.join(new_run_dir(documents.sparkSession, "span_model"), "spans"))
    # At most 4 kinds times 3 answers of each of 5 labelers: 972 rows.
    counted = found.where("n > 0").groupBy("kind", *names).agg(F.sum("n").alias("n")).orderBy("kind", *names).collect()
    rows = np.array([tuple(r) for r in counted], dtype=np.int64).reshape(-1, 7)
    right, chance = weigh_votes(rows[:, 0], rows[:, 1:6], rows[:, 6].astype(float))
    chance_of = {tuple(r[:6]): c for r, c in zip(rows.tolist(), chance)}
    smallest = Window.partitionBy("kind", "certain").orderBy("hash")
    examples = (found.where("n = 0").dropDuplicates(["kind", "certain", "hash"]).withColumn("place", F.row_number().over(smallest))
                .where(F.col("place") <= sample).orderBy("kind", "certain", "hash").select("kind", *names, "places").collect())
    return SpanModel(fit_classifier(np.array([r["places"] for r in examples], dtype=np.int64).reshape(-1, N_FEATURES),
                                    np.array([chance_of[tuple(r)[:6]] for r in examples])), right)


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The strict spans of a text, and these together with those that the model adds."""
    strict = strict_spans(text)
    added = [s for s in proposed_spans(text, strict) if model.accepts(text, s)]
    return strict, sorted(strict + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


FOUND_SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                "spans string")


def find_private_data(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Personal data in every row of ``documents`` (doc_id, text).

    Returns the number of strict spans of each kind, a digest of them, and all spans as
    ``kind:start:end`` in code points, the end exclusive, in order of start. A null text is an empty one.
    Repeated rows give repeated results, an empty table gives none, and other columns play no part.
    """
    model = model or learn_span_model(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            out: dict[str, list] = {f"n_{k}": [] for k in KINDS} | {"base_sha256": [], "spans": []}
            for text in texts(batch):
                strict, spans = all_spans(text, model)
                for i, kind in enumerate(KINDS):
                    out[f"n_{kind}"].append(sum(s[1] == i for s in strict))
                out["base_sha256"].append(hashlib.sha256(written(strict).encode()).hexdigest())
                out["spans"].append(written(spans))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(run, FOUND_SCHEMA)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_private_data(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, all other columns as they were.

    A null text stays null. Repeated rows stay, and an empty table gives an empty one.
    """
    model = model or learn_span_model(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield with_column(batch, "text", [
                t and masked(t, all_spans(t, model)[1]) for t in batch.column("text").to_pylist()])

    return in_small_batches(documents).mapInArrow(run, documents.schema)
