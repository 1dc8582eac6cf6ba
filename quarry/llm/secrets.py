"""Finding credentials in texts: wide candidates, and a random forest that removes the false positives.

Any long run of key characters is a candidate, and so is whatever is assigned to the name of a credential,
however short and with any signs. The forest judges it by its length, by how its characters
follow each other, by how much of it is words, and by the words and the path around it. It learns from
labelled findings; where a corpus has none, :func:`seed_findings` labels the plain cases by strict rules.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import ship_package

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
NAMING = r"""(?i)(token|secret|passw(?:or)?d|credential|(?:api|access|private|auth)[_-]?key)["']?\s*[:=]\s*"""
NAMES = re.compile(NAMING)
NAMED = re.compile(NAMING + r"""["']?$""")
#: What is assigned: up to the closing quote, or else up to white space.
VALUE = re.compile(r'''"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?([^\s"']\S*)''')
ASSIGNED = re.compile(r"""[:=]\s*["']?$""")
PATH_WORDS = re.compile(r"(?i)config|env|secret|credential|deploy|\.(?:ya?ml|ini|toml|json|properties|pem)\b")
#: The commonest pairs of letters in European languages: ordinary words are full of them.
PAIRS = frozenset("th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri "
                  "ro ic ne ea ra ce li ch ll be ma si om ur la el un os qu ie ue ei ge sc nu au us eu ai".split())
FEATURES = ["size", "digits", "capitals", "kinds_change", "letter_pairs", "word_cover", "entropy", "hex", "quoted", "assigned",
            "named", "path"]
CONTEXT = 40


def features_of(text: str, start: int, end: int, path: str) -> list[float]:
    """The forest's view of one candidate, in the order of ``FEATURES``."""
    found, before = text[start:end], text[max(0, start - CONTEXT):start]
    n = len(found)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in found]
    low = found.lower()
    letters = [low[i:i + 2] for i in range(n - 1) if low[i:i + 2].isalpha()]
    counts = [found.count(c) / n for c in set(found)]
    worded = sum(len(w) for w in re.findall(r"[a-z]{4,}", low)
                 if sum(w[i:i + 2] in PAIRS for i in range(len(w) - 1)) * 2 >= len(w) - 1)
    return [float(n), kinds.count("d") / n, kinds.count("u") / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            sum(p in PAIRS for p in letters) / max(1, len(letters)), worded / n, -sum(p * math.log2(p) for p in counts),
            float(re.fullmatch("[0-9a-fA-F]+", found) is not None), float(before[-1:] in "\"'" and before != ""),
            float(ASSIGNED.search(before) is not None), float(NAMED.search(before) is not None),
            float(PATH_WORDS.search(path or "") is not None)]


def spans_of(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order. A run of key characters can lie within an assigned value."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    names = list(NAMES.finditer(text))
    for name, end in zip(names, [*(n.start() for n in names[1:]), len(text)]):
        if value := VALUE.match(text, name.end(), end):
            start, stop = value.span(value.lastindex)
            if value.lastindex == 3:  # without quotes, the sentence or the code around it may end right after the value
                own = value[3]
                closing = "".join(b for a, b in ("()", "[]", "{}", "<>") if a not in own)
                stop = start + len(own.rstrip(",;.\"'" + closing) or own)
            found.add((start, stop))
    return sorted(found)


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``start``, ``length`` (characters) and its ``features``."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows: list[tuple] = []
            for doc, text, where in zip(*(part.column(i).to_pylist() for i in range(3))):
                rows += [(doc, start, end - start, features_of(text, start, end, where)) for start, end in spans_of(text or "")]
            docs_, starts, sizes, features = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_, part.column(0).type), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(features, pa.list_(pa.float64()))], names=["doc_id", "start", "length", "features"])

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text", F.col(path).cast("string").alias("path"))
            .mapInArrow(work, f"doc_id {kind}, start bigint, length bigint, features array<double>"))


def seed_findings(spark: SparkSession, rows: int = 1200) -> DataFrame:
    """Labelled findings made by rule, for corpora without any: ``text``, ``start``, ``length``, ``path``, ``secret``.

    Random keys in hexadecimal and base 64, assigned to names of credentials or only quoted, are secrets.
    Card-like numbers, dates, paths, joined words, and digests given as checksums are not. Every other row is a
    short value assigned to the name of a credential: passwords of random characters and signs, or of a word with
    digits and a sign, are secrets; plain words, placeholders and references to settings are not.
    """
    i = F.expr("id div 2")
    key = F.when(i % 3 == 0, F.sha1(i.cast("string"))).when(i % 3 == 1, F.expr(
        "replace(base64(unhex(sha2(cast(id as string), 256))), '=', '')")).otherwise(F.md5(i.cast("string")))
    names = F.array(*map(F.lit, ["token = \"", "api_key: ", "password='", "secret=", "the access_key is \"", "\""]))
    words = F.array(*map(F.lit, ["report", "general", "station", "between", "weather", "section", "another", "version"]))
    word = [F.element_at(words, (F.crc32(F.concat(i.cast("string"), F.lit(f"/{k}"))) % 8 + 1).cast("int")) for k in range(3)]
    number = F.substring(F.translate(F.sha2(i.cast("string"), 256), "abcdef", "012345"), 1, 16)
    plain = (F.when(i % 5 == 0, number).when(i % 5 == 1, F.concat_ws("-", *word)).when(i % 5 == 2, F.concat_ws("/", F.lit("docs"), *word))
             .when(i % 5 == 3, F.concat_ws("_", F.lit("2024-01-15"), *word)).otherwise(F.sha1(i.cast("string"))))
    told = F.array(*map(F.lit, ["", "see ", "number ", "file: ", "sha1 checksum "]))
    secret = i % 2 == 0
    half = (i / 2).cast("int")
    before = F.when(secret, F.element_at(names, half % 6 + 1)).when(i % 5 == 4, F.lit("sha1 checksum ")).otherwise(F.element_at(told, half % 4 + 1))
    long = F.struct(before.alias("before"), F.when(secret, key).otherwise(plain).alias("value"), F.lit("").alias("after"))

    mixed = F.substring(F.expr("base64(unhex(sha2(concat(id, '/short'), 256)))"), 1, 40)
    signed = F.translate(mixed, "aeiouAEIOU+/", "@!$#%&*?^~_-")
    size = (8 + half % 13).cast("int")
    sign = F.element_at(F.array(*map(F.lit, "!@$#&")), half % 5 + 1)
    password = (F.when(half % 3 == 0, F.concat(F.initcap(word[0]), F.crc32(mixed) % 1000 + 10, sign))
                .when(half % 3 == 1, F.substring(mixed, 1, size)).otherwise(F.substring(signed, 1, size)))
    harmless = (F.when(half % 6 == 0, F.concat(F.lit("${"), F.upper(word[0]), F.lit("}"))).when(half % 6 == 1, F.concat_ws(".", word[0], word[1]))
                .when(half % 6 == 2, F.concat(F.lit("<"), word[0], F.lit(">"))).when(half % 6 == 3, F.repeat(F.lit("*"), size))
                .when(half % 6 == 4, F.element_at(F.array(*map(F.lit, ["none", "true", "the", "required", "string"])), half % 5 + 1)).otherwise(word[0]))
    quote = F.element_at(F.array(*map(F.lit, ["", "\"", "'", ""])), (F.crc32(F.concat(mixed, F.lit("q"))) % 4 + 1).cast("int"))
    naming = F.element_at(F.array(*map(F.lit, ["password=", "password: ", "passwd = ", "secret: ", "token="])), (F.crc32(mixed) % 5 + 1).cast("int"))
    short = F.struct(F.concat(naming, quote).alias("before"), F.when(secret, password).otherwise(harmless).alias("value"), quote.alias("after"))
    return (spark.range(rows, numPartitions=1)
            .select(F.when(F.col("id") % 2 == 0, long).otherwise(short).alias("x"), secret.alias("secret"),
                    F.when(half % 4 == 0, F.lit("app/config.yml")).otherwise(F.lit("notes.txt")).alias("path"))
            .select(F.concat(F.lit("and then "), "x.before", "x.value", "x.after").alias("text"), (F.length("x.before") + 9).cast("long").alias("start"),
                    F.length("x.value").cast("long").alias("length"), "path", "secret"))


def fit_forest(findings: DataFrame, most: int = 50_000, trees: int = 30) -> RandomForestClassificationModel:
    """Train on labelled findings (columns as in :func:`seed_findings`), ``most`` rows of them at most, chosen by hash."""
    ship_package(findings.sparkSession)
    kind = "features array<double>, label double"

    def work(batches):
        for rows in batches:
            yield pa.RecordBatch.from_pylist(
                [{"features": features_of(r["text"], r["start"], r["start"] + r["length"], r["path"]), "label": float(r["secret"])}
                 for r in rows.to_pylist()], schema=pa.schema([("features", pa.list_(pa.float64())), ("label", pa.float64())]))

    chosen = findings.orderBy(F.xxhash64("text", "start")).limit(most)
    rows = chosen.mapInArrow(work, kind).select(array_to_vector("features").alias("features"), "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=8, minInstancesPerNode=3, seed=7).fit(rows)


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, path: str = "source", least: float = 0.5) -> DataFrame:
    """All candidates with the forest's ``score`` and whether each is a ``secret``: ``doc_id``, ``start``, ``length``.

    Null and empty texts have no candidates; a null path counts as empty. Repeated rows give repeated findings.
    """
    rows = candidates(docs, path).withColumn("features", array_to_vector("features"))
    score = vector_to_array("probability")[1]
    return forest.transform(rows).select("doc_id", "start", "length", score.alias("score"), (score >= least).alias("secret"))


def redact(docs: DataFrame, findings: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The documents with every secret found in them replaced by ``mark``, overlapping ones by one; all columns and rows are kept."""
    spans = (findings.filter("secret").groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("_spans"))
             .withColumn("_spans", F.array_sort("_spans")))
    text = F.expr(f"""aggregate(_spans, struct('' as done, 0 as at), (a, s) -> struct(
        if(s.start >= a.at, concat(a.done, substr(text, a.at + 1, int(s.start) - a.at), '{mark}'), a.done) as done,
        greatest(a.at, int(s.start + s.length)) as at), a -> concat(a.done, substr(text, a.at + 1)))""")
    return docs.join(spans, "doc_id", "left").withColumn("text", F.coalesce(text, "text")).select(*docs.columns)
