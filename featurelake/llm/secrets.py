"""Secret scanner: candidate strings judged by a random forest.

Every long token of a text is a candidate.  The forest sees its length, how its characters
follow one another, how much of it common words cover, whether it looks like a path, and the
text before it; labelled findings teach it to drop false positives.  Without them
it learns from keys made in the usual formats and from strings that are clearly something else.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import let, words
from featurelake.sinks.tables import materialize

MIN_LENGTH = 16
#: Characters of a token; ``=`` only pads its end, elsewhere it parts a name from a value.
_PART = r"A-Za-z0-9+/_.\-"
_TOKEN = rf"[{_PART}]++(?:={{1,2}}(?![{_PART}=]))?"
#: So many characters of each piece in front of a token are looked at.
_REACH = 64
_NAMES = r"(?i)(token|secret|passw|passphrase|credential|api.?key|access.?key|private.?key|auth)"
#: Formats of keys that their issuers document.
_ISSUED = (r"^(AKIA[0-9A-Z]{16}|AIza[0-9A-Za-z_\-]{35}|gh[pousr]_[0-9A-Za-z]{36}|github_pat_\w{60,}|glpat-[\w\-]{20}|npm_[0-9A-Za-z]{36}"
           r"|[sr]k_(live|test)_[0-9A-Za-z]{24,}|xox[abprs]-[0-9A-Za-z\-]{10,}|eyJ[\w\-]+\.eyJ[\w\-]+\.[\w\-]+)$")
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change.?me|x{6}|your[_.\-]|^(.{1,8}?)\1+$"
#: Marks that names, paths and words do not have: digits that run into letters, inner capitals, long numbers.
_OPAQUE = r"[0-9][A-Za-z]|[a-z][A-Z]|[0-9]{5}"
FEATURES = ("n_chars", "digit_share", "upper_share", "class_changes", "hex_only", "vowel_changes", "distinct_share",
            "dictionary_share", "path_marks", "named_before", "assigned", "quoted")


def secret_candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, word_at, token_at, candidate, before)`` for each long token.

    ``word_at`` is the place of its word in the text and ``token_at`` its place among the
    tokens of that word.  ``before`` is what leads up to it: the two tokens or words in front
    and the marks between, such as ``"api_key":"``.
    """

    def located(item: Column, tokens: Column) -> Column:
        parts = F.regexp_extract_all(item["word"], F.lit(rf"[^{_PART}]*+{_TOKEN}"), F.lit(0))
        ahead = F.array(*[F.concat(F.coalesce(F.get(tokens, item["at"] - back), F.lit("")), F.lit(" ")) for back in (2, 1)])
        return let(F.concat(ahead, parts), lambda run: F.transform(F.slice(run, 3, F.size(run)), lambda part, at: F.struct(
            item["at"].alias("word_at"), at.alias("token_at"), F.regexp_extract(part, _TOKEN, 0).alias("candidate"),
            F.concat(F.right(F.get(run, at), F.lit(_REACH)), F.right(F.get(run, at + 1), F.lit(_REACH)),
                     F.right(F.regexp_extract(part, rf"^[^{_PART}]*", 0), F.lit(_REACH))).alias("before"))))

    def picked(tokens: Column) -> Column:
        marked = F.filter(F.transform(tokens, lambda word, at: F.struct(at.alias("at"), word.alias("word"))),
                          lambda item: F.length(item["word"]) >= MIN_LENGTH)
        return F.flatten(F.transform(marked, lambda item: located(item, tokens)))

    found = docs.select("doc_id", F.xxhash64("text").alias("content"), F.inline(let(words(F.col("text")), picked)))
    return found.where(F.length("candidate") >= MIN_LENGTH)


def common_words(docs: DataFrame, n: int = 300) -> list[str]:
    """The ``n`` most frequent lower-case words of three to eight letters in all documents."""
    found = docs.select(F.explode(words(F.lower("text"))).alias("word")).where(F.col("word").rlike("^[a-z]{3,8}$"))
    top = found.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(n)
    return [row["word"] for row in top.collect()]


def candidate_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """``candidates`` with the columns of ``FEATURES``."""
    text = F.col("candidate")
    size = F.length(text).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    covered = F.lit(0.0)
    if dictionary:
        rest = F.regexp_replace(F.lower(text), "|".join(sorted(dictionary, key=lambda word: (-len(word), word))), "")
        covered = 1 - F.length(rest) / size
    made = {
        "n_chars": F.least(size, F.lit(200.0)), "digit_share": share("[0-9]"), "upper_share": share("[A-Z]"),
        "class_changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "hex_only": text.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "vowel_changes": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / size, "dictionary_share": covered,
        "path_marks": share(r"[/.]"), "named_before": F.col("before").rlike(_NAMES).cast("double"),
        "assigned": F.col("before").rlike(r"[:=]>?[\s\"'\\]*$").cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
    }
    return candidates.withColumns(made)


def made_key(text: Column) -> Column:
    """A key made from the digest of ``text``, in one of the usual formats."""
    digest = F.sha2(text, 512)
    packed = F.base64(F.unhex(F.left(digest, F.lit(64))))
    plain = F.regexp_replace(packed, "[+/=]", "")
    forms = [F.left(digest, F.lit(32)), F.left(digest, F.lit(40)), F.left(digest, F.lit(64)), F.upper(F.left(digest, F.lit(40))), packed,
             F.left(plain, F.lit(20)), F.left(plain, F.lit(32)), plain, F.concat(F.lit("AKIA"), F.upper(F.left(plain, F.lit(16))))]
    return F.array(*forms)[F.pmod(F.xxhash64(text), F.lit(len(forms))).cast("int")]


def made_name(text: Column, dictionary: list[str]) -> Column:
    """Common words joined as in a path, a host or a long word, picked by the hash of ``text``."""
    pool = F.lit([*dictionary, "folder", "index", "value", "config", "number", "report"])

    def word(at: Column) -> Column:
        pick = F.xxhash64(text, at)
        return F.concat(pool[F.pmod(pick, F.size(pool)).cast("int")], F.when(F.pmod(pick, F.lit(7)) == 0, F.pmod(pick, F.lit(10)).cast("string")).otherwise(""))

    mark = F.array(*[F.lit(mark) for mark in ("/", ".", "_", "-", "")])[F.pmod(F.xxhash64(text), F.lit(5)).cast("int")]
    return F.concat(word(F.lit(0)), *[part for at in range(1, 4) for part in (mark, word(F.lit(at)))])


def training_examples(candidates: DataFrame, dictionary: list[str], rows: int, seed: int) -> DataFrame:
    """``(candidate, before, label)``: clear cases among the candidates, and made ones.

    Keys in the format of a known issuer are secrets.  Numbers, placeholders, and names or
    words found in different texts are not.  Other candidates get no label.  About ``rows``
    distinct candidates also lend what stands before them to a made key and to a made name,
    so that neither kind is told by its surroundings.
    """
    strings = materialize(candidates.groupBy("candidate").agg(
        F.max("before").alias("before"), (F.min("content") != F.max("content")).alias("recurs")))
    part = max(1, strings.count() // rows)
    text = F.col("candidate")
    refuted = text.rlike(_PLACEHOLDER) | ~text.rlike("[A-Za-z]") | (F.col("recurs") & ~text.rlike(_OPAQUE))
    own = F.when(refuted, 0.0).when(text.rlike(_ISSUED), 1.0)
    cases = F.array(*[F.struct(found.alias("candidate"), label.alias("label")) for found, label in (
        (text, own), (made_key(text), F.lit(1.0)), (made_name(text, dictionary), F.lit(0.0)))])
    picked = strings.where(F.pmod(F.xxhash64(F.lit(seed), "candidate"), F.lit(part)) == 0)
    return picked.select("before", F.inline(cases)).where("label IS NOT NULL")


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, training_rows: int = 20_000, trees: int = 20,
                 min_probability: float = 0.5, seed: int = 5) -> DataFrame:
    """``(doc_id, word_at, token_at, candidate, probability, is_secret)`` for every candidate in ``docs``.

    ``findings(candidate, is_secret)`` are labelled findings; ``training_examples`` stand in
    for them when there are none.  The forest is fitted on at most about ``training_rows`` of
    each kind, picked by hash.  With labelled findings of one kind only, their share is every
    candidate's probability.  NULL and short texts have no candidates.
    """
    dictionary = common_words(docs)
    candidates = materialize(candidate_features(secret_candidates(docs), dictionary))
    if findings is None:
        picked = materialize(candidate_features(training_examples(candidates, dictionary, training_rows, seed), dictionary))
        sizes = {row["label"]: row["n"] for row in picked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    else:
        known = findings.where("candidate IS NOT NULL AND is_secret IS NOT NULL").groupBy("candidate").agg(
            F.max(F.col("is_secret").cast("double")).alias("label"))
        labelled = candidates.join(known, "candidate")
        sizes = {row["label"]: row["n"] for row in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
        part = F.when(F.col("label") == 1, max(1, sizes.get(1.0, 0) // training_rows)).otherwise(max(1, sizes.get(0.0, 0) // training_rows))
        picked = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id", "word_at", "token_at"), part) == 0)
    columns = ["doc_id", "word_at", "token_at", "candidate", "probability", (F.col("probability") >= min_probability).alias("is_secret")]
    if len(sizes) < 2:
        return candidates.withColumn("probability", F.lit(float(next(iter(sizes), 0.0)))).select(*columns)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, labelCol="label", probabilityCol="chances")
    fitted = forest.fit(vectors.transform(picked).select("features", "label"))
    judged = fitted.transform(vectors.transform(candidates))
    return judged.withColumn("probability", vector_to_array("chances")[1]).select(*columns)
