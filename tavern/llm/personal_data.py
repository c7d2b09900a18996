"""Find personal data with patterns and weakly supervised labellers.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by pattern and always reported.  Looser candidates (local phone
numbers, identity numbers, bank accounts) are judged by a classifier that has
no hand-labelled data: format, gazetteer and context labellers vote on all
candidates, expectation-maximisation estimates how far each can be trusted, and
a logistic model is fitted to the resulting probabilities.  Texts are only
touched by built-in column functions; the driver sees one count per vote pattern.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.session import job_dir

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Kind: pattern, a cheap test whether the text can hold it, a check of the match x.m.
# Look-behinds and possessive counts only save retries inside one run of characters.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "contains(text, '@')", "true"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "numeric", rf"x.m rlike '^{BYTE}(?:[.]{BYTE}){{3}}$'"),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", "numeric", "luhn_check(regexp_replace(x.m, '[^0-9]', ''))"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "contains(text, '+')", "length(regexp_replace(x.m, '[^0-9]', '')) between 8 and 15"),
}
LOOSE = (r"(?<![A-Za-z0-9+.])(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
         r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7})(?![A-Za-z0-9])")
# Words that name personal data, in the languages of the corpus.
GAZETTEER = ["phone", "telephone", "tel", "mobile", "fax", "call", "card", "account", "iban", "ssn", "passport", "email", "mail",
             "contact", "telefon", "handy", "konto", "karte", "ausweis", "téléphone", "carte", "compte", "teléfono", "móvil", "tarjeta", "cuenta"]
LABELLERS = ["format", "gazetteer", "context", "variety"]
SPAN = "struct<s: int, e: int, m: string, before: string>"


def located(pattern: str, gate: str, check: str) -> str:
    """SQL for the array of matches with code-point positions and the text before each.

    Spark returns matches and the gaps between them, but no positions; these
    are the running lengths of both.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"""if({gate}, filter(aggregate(
        zip_with(regexp_extract_all(text, '{quoted}', 0), split(text, '{quoted}'), (m, gap) -> named_struct('m', m, 'gap', gap)),
        named_struct('at', 0, 'found', cast(array() as array<{SPAN}>)),
        (held, x) -> named_struct('at', held.at + length(x.gap) + coalesce(length(x.m), 0), 'found', if(x.m is null, held.found,
            concat(held.found, array(named_struct('s', held.at + length(x.gap), 'e', held.at + length(x.gap) + length(x.m), 'm', x.m, 'before', right(x.gap, 24)))))),
        held -> held.found), x -> {check}), cast(array() as array<{SPAN}>))"""


def votes(alias: str, strict: str) -> dict[str, str]:
    """One SQL condition per labeller for the candidate ``alias``."""
    names = "|".join(GAZETTEER)
    return {
        "format": strict,
        "gazetteer": f"lower({alias}.before) rlike '(^|[^a-z])({names})[^a-z]'",
        "context": f"{alias}.before rlike '[:=#(]\\\\s*$'",
        "variety": f"size(array_distinct(split({alias}.m, ''))) > 5",
    }


def label_model(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability of personal data per vote pattern, by expectation-maximisation.

    Each labeller has its own hit and false-alarm rate; votes are independent
    given the truth.  Starting rates favour the labellers a little over chance.
    """
    hit, alarm, prior = [0.7] * len(LABELLERS), [0.3] * len(LABELLERS), 0.5
    belief: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for pattern in product((False, True), repeat=len(LABELLERS)):
            yes = prior * math.prod(h if v else 1 - h for h, v in zip(hit, pattern))
            no = (1 - prior) * math.prod(a if v else 1 - a for a, v in zip(alarm, pattern))
            belief[pattern] = yes / (yes + no)
        total = sum(counts.values())
        true = sum(n * belief[p] for p, n in counts.items())
        prior = (true + 1) / (total + 2)
        hit = [(sum(n * belief[p] for p, n in counts.items() if p[i]) + 2) / (true + 3) for i in range(len(LABELLERS))]
        alarm = [(sum(n * (1 - belief[p]) for p, n in counts.items() if p[i]) + 1) / (total - true + 3) for i in range(len(LABELLERS))]
        # A vote is never evidence against personal data, only weak or strong evidence for it.
        alarm = [min(a, h) for a, h in zip(alarm, hit)]
    return belief


def span_classifier(counts: dict[tuple[bool, ...], int], belief: dict[tuple[bool, ...], float], rounds: int = 400) -> list[float]:
    """Logistic weights (bias first) on all votes but the format's, fitted to the beliefs."""
    weights, total = [0.0] * len(LABELLERS), max(sum(counts.values()), 1)
    for _ in range(rounds):
        slope = [0.01 * w for w in weights]
        for pattern, n in counts.items():
            x = (1.0, *map(float, pattern[1:]))
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - belief[pattern]
            slope = [s + n / total * miss * v for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its spans of personal data.

    Columns: ``id_col``, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    pattern spans as kind:start:end), spans (all spans; the classifier's have
    kind ``other``).  Positions count code points, ends are exclusive.  Null
    and empty texts have no spans.  Repeated rows each get a result; other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = (text.withColumn("numeric", F.expr("text rlike '[0-9][ .-]?[0-9]'"))
             .select("id", *(F.expr(located(*rule)).alias(kind) for kind, rule in PATTERNS.items()),
                     F.expr(located(LOOSE, "numeric", "true")).alias("loose")))
    taken = "concat(email, ip, card, phone)"
    path = job_dir(spark, "personal-data")
    found.withColumn("loose", F.expr(f"filter(loose, x -> not exists({taken}, b -> b.s < x.e and x.s < b.e))")).write.parquet(path)
    found = spark.read.schema(f"id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{k} array<{SPAN}>" for k in [*PATTERNS, "loose"])).parquet(path)

    pool = (found.select(F.explode(F.expr(f"concat(transform({taken}, x -> struct(x, true as strict)), transform(loose, x -> struct(x, false as strict)))")).alias("c"))
            .select(*(F.expr(sql).alias(name) for name, sql in votes("c.x", "c.strict").items())))
    counts = {tuple(bool(v) for v in row[:-1]): row[-1] for row in pool.groupBy(*LABELLERS).count().collect()}
    weights = span_classifier(counts, label_model(counts))
    cast = votes("x", "false")
    score = f"{weights[0]!r}D" + "".join(f" + if({cast[name]}, {w!r}D, 0D)" for name, w in zip(LABELLERS[1:], weights[1:]))
    accepted = f"filter(loose, x -> ({cast['gazetteer']} or {cast['context']}) and {score} > 0)"

    def listed(kind: str, spans: str) -> str:
        return f"transform({spans}, x -> concat('{kind}:', x.s, ':', x.e))"

    base = "concat(" + ", ".join(listed(k, k) for k in PATTERNS) + ")"
    return found.select(F.col("id").alias(id_col), *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(F.expr(f"array_join({base}, ',')"), 256).alias("base_sha256"),
                        F.expr(f"array_join(concat({base}, {listed('other', accepted)}), ',')").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
