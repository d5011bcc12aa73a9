"""Personal data in texts: where it is, and texts with it masked.

E-mail addresses, IP addresses, payment card numbers and international phone
numbers are found by patterns and checks, and always count. Further candidates
(national phone numbers, written-out e-mail addresses, keys and other secrets)
count if a classifier says so. It is trained without labelled spans:

1. Labelers vote on every candidate, for, against or not at all: its exact
   form, lists of known parts (domains, issuers, dialling codes, key prefixes),
   and the words before it.
2. Expectation-maximisation estimates how reliable each labeler is and how
   probable each combination of votes makes personal data.
3. A logistic regression learns these probabilities from the votes and the
   candidate's kind and surroundings.

Only counts of vote combinations, of which there are a few hundred at most,
leave the executors. Everything over texts is Spark SQL.

Positions count code points, and ends are exclusive. A null or empty text has
no spans; masking leaves a null text null. Repeated rows are treated alike.
Texts are searched whole, and patterns are written to take time in proportion
to a text's length.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

# A match begins where a run of its characters begins, or where the last match
# ended. Without that condition, a long run would be tried from each character.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "contains(text, '@')"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "text RLIKE '[0-9][.][0-9]'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "text RLIKE '[0-9]'"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "contains(text, '+')"),
}
#: Candidates for the classifier: kind, pattern, and when to look for it.
FURTHER = {
    "national": ("phone", r"\([0-9]{3}\) ?[0-9]{3}[-. ][0-9]{4}(?![0-9])", "contains(text, '(')"),
    "written_out": ("email", r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z]{2,20}", "text RLIKE '[(\\\\[]at[)\\\\]]'"),
    "key": ("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+", "text RLIKE '[A-Za-z0-9+/_-]{24}'"),
}
CHECKS = {
    "email": "true",
    "ip": r"x.value RLIKE '^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:[.]|$)){4}$'",
    "card": "length(regexp_replace(x.value, '[ -]', '')) BETWEEN 14 AND 19 AND luhn_check(regexp_replace(x.value, '[ -]', ''))",
    "phone": "length(regexp_replace(x.value, '[^0-9]', '')) BETWEEN 10 AND 15",
    "national": "true",
    "written_out": "true",
    "key": "x.value RLIKE '[0-9]' AND x.value RLIKE '[A-Za-z]'",
}

#: Votes of the three labelers on a candidate ``x`` of each kind: 1, -1 or 0.
FORM = {
    "email": "IF(x.value RLIKE '[.\\\\])\\\\x20][A-Za-z]{2,20}$', 1, -1)",
    "ip": "IF(x.value RLIKE '(^|[.])0[0-9]', -1, 1)",
    "card": "IF(x.value RLIKE '^([0-9]{14,19}|[0-9]{4}([ -][0-9]{3,6}){2,4})$', 1, -1)",
    "phone": "IF(x.value RLIKE '[0-9]{3}[-. ]?[0-9]{2,4}$', 1, -1)",
    "secret": "IF(x.value RLIKE '^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$' OR length(regexp_replace(x.value, '[^0-9]', '')) >= 4 AND x.value RLIKE '[A-Z]' AND x.value RLIKE '[a-z]', 1, -1)",
}
KNOWN_PARTS = {
    "email": "IF(lower(x.value) RLIKE '(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu)$', 1, 0)",
    "ip": "IF(x.value RLIKE '^(0|10|127|169[.]254|192[.]168|2[2-5][0-9])[.]', -1, 1)",
    "card": "IF(x.value RLIKE '^(4|5[1-5]|2[2-7]|3[47]|35|30|36|38|6)', 1, -1)",
    "phone": "IF(x.value RLIKE '^[+](1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^[(][2-9]', 1, -1)",
    "secret": "IF(x.value RLIKE '^(AKIA|ghp_|gho_|sk-|pk_|xox[bap]-|eyJ)', 1, IF(contains(x.value, '/') AND x.value RLIKE '/.*/', -1, 0))",
}
CUES = {
    "email": "mail|contact|write to|correo|courriel|schreib",
    "ip": "ip|server|host|client|address|login",
    "card": "card|visa|master|amex|karte|carte|tarjeta|pay",
    "phone": "phone|tel|call|mobile|fax|ruf|appel|llam",
    "secret": "token|secret|passw|key|auth|bearer|credential",
}
AGAINST = "version|isbn|issn|doi|commit|sha1|sha256|md5|checksum|http|www"

_ORDER = "CASE kind " + " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(KINDS)) + " END"
_FOUND = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _placed(name: str) -> str:
    """Matches that pass their check, with their positions and surroundings, from the matches and the gaps between them."""
    check = CHECKS[name].replace("x.value", f"m.value_{name}")
    return f"""aggregate(
        arrays_zip(value_{name}, gap_{name}, slice(gap_{name}, 2, 2147483647)),
        named_struct('at', 0, 'found', CAST(array() AS {_FOUND})),
        (so_far, m) -> named_struct(
            'at', so_far.at + char_length(m.gap_{name}) + coalesce(char_length(m.value_{name}), 0),
            'found', IF(m.value_{name} IS NULL OR NOT ({check}), so_far.found, array_append(so_far.found, named_struct(
                'start', so_far.at + char_length(m.gap_{name}), 'end', so_far.at + char_length(m.gap_{name}) + char_length(m.value_{name}),
                'value', m.value_{name}, 'before', right(m.gap_{name}, 24), 'after', left(m.`2`, 1))))),
        done -> done.found)"""


def _candidates(name: str, kind: str, base: bool) -> str:
    """Matches of one pattern with the labelers' votes."""
    votes = f"""'form', {FORM[kind]}, 'parts', {KNOWN_PARTS[kind]},
        'context', IF(lower(x.before) RLIKE '{AGAINST}', -1, IF(lower(x.before) RLIKE '{CUES[kind]}', 1, 0)),
        'quoted', IF(x.before RLIKE '["\\'=:] ?$', 1, 0), 'apart', IF(x.after RLIKE '^[A-Za-z0-9]', 0, 1)"""
    return f"transform(found_{name}, x -> named_struct('start', x.start, 'kind', '{kind}', 'end', x.end, 'base', {str(base).lower()}, {votes}))"


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with columns base_spans and further_spans, each an array of candidates with their votes."""
    sources = {**{k: (k, *v) for k, v in PATTERNS.items()}, **FURTHER}
    parts = {}
    for name, (_, pattern, when) in sources.items():
        # Texts that can't hold a match are not searched.
        parts[f"value_{name}"] = F.when(F.expr(when), F.expr(f"regexp_extract_all(text, {_literal(pattern)}, 0)")).otherwise(F.expr("CAST(array() AS array<string>)"))
        parts[f"gap_{name}"] = F.when(F.expr(when), F.expr(f"split(text, {_literal(pattern)}, -1)")).otherwise(F.expr("CAST(array() AS array<string>)"))
    found = docs.withColumns(parts).withColumns({f"found_{name}": F.expr(_placed(name)) for name in sources}).drop(*parts)
    base = ", ".join(_candidates(k, k, True) for k in PATTERNS)
    further = ", ".join(_candidates(name, kind, False) for name, (kind, _, _) in FURTHER.items())
    return (found.withColumns({"base_spans": F.expr(f"concat({base})"), "further_spans": F.expr(f"concat({further})")})
            .withColumn("further_spans", F.expr("filter(further_spans, x -> NOT exists(base_spans, b -> b.start < x.end AND x.start < b.end))"))
            .drop(*(f"found_{name}" for name in sources)))


FEATURES = ("form", "parts", "context", "quoted", "apart")


def estimate_truth(votes: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """Probability that each combination of votes stands for personal data, by expectation-maximisation.

    ``votes``: combinations with their counts. Labelers are taken to err
    independently; at first each is thought right four times in five.
    """
    labelers = range(len(votes[0][0]))
    right = {(j, truth): 0.8 for j in labelers for truth in (0, 1)}
    share, chance = 0.5, []
    for _ in range(rounds):
        chance = []
        for combination, _ in votes:
            odds = math.log(share / (1 - share))
            for j, vote in enumerate(combination):
                if vote:
                    yes, no = right[j, 1], right[j, 0]
                    odds += math.log(yes / (1 - no)) if vote > 0 else math.log((1 - yes) / no)
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        total = sum(n for _, n in votes)
        share = min(0.98, max(0.02, sum(p * n for p, (_, n) in zip(chance, votes)) / total))
        for j, truth in product(labelers, (0, 1)):
            # Four votes in five right are assumed besides those seen, which keeps the estimates from 0 and 1.
            agreed, cast = 8.0, 10.0
            for p, (combination, n) in zip(chance, votes):
                if combination[j]:
                    weight = n * (p if truth else 1 - p)
                    cast += weight
                    agreed += weight * ((combination[j] > 0) == bool(truth))
            right[j, truth] = min(0.99, agreed / cast)
    return chance


def fit_span_classifier(rows: list[tuple[str, tuple[int, ...], float]], steps: int = 300) -> dict[str, float]:
    """Weights of a logistic regression by feature name; ``rows``: kind, features and count of each combination."""
    if not rows:
        return {}
    truth: list[float] = []
    for kind in KINDS:
        of_kind = [(features[:3], n) for k, features, n in rows if k == kind]
        truth += estimate_truth(of_kind) if of_kind else []
    rows = sorted(rows, key=lambda r: KINDS.index(r[0]))
    inputs = [{**{f: float(x) for f, x in zip(FEATURES, features) if x}, kind: 1.0} for kind, features, _ in rows]
    # Frequent combinations count for more, but not in proportion, or they would decide alone.
    scale = [math.sqrt(n) for _, _, n in rows]
    total = sum(scale)
    weights = dict.fromkeys((*FEATURES, *KINDS), 0.0)
    for _ in range(steps):
        slope = {name: 0.001 * w for name, w in weights.items()}
        for x, p, n in zip(inputs, truth, scale):
            error = (1 / (1 + math.exp(-sum(weights[f] * v for f, v in x.items()))) - p) * n / total
            for f, v in x.items():
                slope[f] += error * v
        for name in weights:
            weights[name] -= 2.0 * slope[name]
    return weights


def train_span_classifier(docs: DataFrame) -> dict[str, float]:
    """Weights learnt from the votes on all candidates in ``docs``."""
    counts = (with_candidates(docs.select("text")).select(F.explode(F.expr("concat(base_spans, further_spans)")).alias("x"))
              .groupBy("x.kind", *(f"x.{f}" for f in FEATURES)).count())
    rows = [(r["kind"], tuple(r[f] for f in FEATURES), float(r["count"])) for r in counts.collect()]  # a few hundred combinations at most
    return fit_span_classifier(sorted(rows))


def _with_spans(docs: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """``row``, text and spans of each of ``docs``; in ``row`` its columns keep out of the way of those made here."""
    weights = train_span_classifier(docs) if weights is None else weights
    odds = " + ".join([*(f"{weights.get(f, 0.0)!r}D * x.{f}" for f in FEATURES), "CASE x.kind " + " ".join(f"WHEN '{k}' THEN {weights.get(k, 0.0)!r}D" for k in KINDS) + " END"])
    order = _ORDER.replace("CASE kind", "CASE x.kind")
    chosen = f"concat(base_spans, filter(further_spans, x -> {odds} > 0))"
    spans = f"array_sort(transform({chosen}, x -> named_struct('start', x.start, 'order', {order}, 'end', x.end, 'kind', x.kind, 'base', x.base)))"
    apart = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")
    return with_candidates(apart).select("row", "text", F.expr(f"coalesce({spans}, array())").alias("spans"))


def find_personal_data(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``spans``: an array of (start, order, end, kind, base), by start and then kind; a column of that name is replaced.

    ``weights`` are those of a classifier trained before; without them it is trained on ``docs``.
    """
    return _with_spans(docs.drop("spans"), weights).select("row.*", "spans")


def summarize_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs``: doc_id, a count for each base kind, a digest of the base spans, and all spans as text."""
    written = "array_join(transform({}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, x -> x.base AND x.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in BASE_KINDS),
        F.expr(f"sha2({written.format('filter(spans, x -> x.base)')}, 256)").alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in angle brackets; overlapping spans give one mask. A column n_chars is kept true."""
    masked = """CASE WHEN size(spans) = 0 THEN text ELSE aggregate(
        spans, named_struct('at', 0, 'parts', CAST(array() AS array<string>)),
        (so_far, x) -> named_struct(
            'at', greatest(so_far.at, x.end),
            'parts', IF(x.start < so_far.at, so_far.parts, concat(so_far.parts, array(substring(text, so_far.at + 1, x.start - so_far.at), concat('<', upper(x.kind), '>'))))),
        done -> concat(array_join(done.parts, ''), substring(text, done.at + 1))) END"""
    out = _with_spans(docs, weights).select("row", F.expr(masked).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.coalesce(F.char_length("text").cast("long"), F.lit(0).cast("long"))}
    return out.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
