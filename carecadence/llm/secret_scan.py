"""Secret scanning with corpus-wide ownership frequency.

A value that looks like a credential and turns up under many owners is an
example copied around, and so is one in many repositories of one owner; one that
stays with one or two owners and few repositories may be live. The scan
finds candidates with regular expressions, counts the owners and repositories of
each candidate's hash over the whole corpus, and tells the two apart. A document
that others repost, edited or not, speaks for one owner only.

Only built-in expressions run, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.llm.common import col, shared_folder, whole_row, words
from carecadence.operators.components import connected_components

#: Spark's JVM and other engines agree on this: only ASCII letters change case here.
_KEYWORDS = r"(?i:password|passwd|secret|token|api_?key)"


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: its pattern, and the group that holds the secret value."""

    name: str
    pattern: str
    group: int = 0
    least_chars: int = 0


#: In this order, candidates that start at the same place are listed.
KINDS = (
    Kind("assign", f"({_KEYWORDS})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", group=2, least_chars=6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
    Kind("prefixed", r"(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk-[A-Za-z0-9]{32,})"),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"
#: What forms and manuals write in place of a password: one repeated character, or words that ask for one.
PLACEHOLDER = (r"(?i)^(?:(.)\1*|your[a-z_.-]*|change[_.-]?(?:me|it|this)|password|passwd|secret|token|api[_-]?key|"
               r"example|placeholder|redacted|undefined|required|optional|string)[.]*$")
#: Texts that share four fifths of their word triples meet in one of the bands 98 times in 100, a tenth once in 1,000.
BANDS, BAND_ROWS, SAMPLE = 8, 4, 128
SUM_BLOCK = 128


def with_candidates(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with one more column: each text's candidates as structs, by start, then kind.

    A struct holds start, rank, end, kind and value; places count code points, ends are
    exclusive. Null and clean texts have an empty list. Spark's expressions give matches
    without their places, so these follow from the lengths of the matches and of the text
    between them. ``df`` must not have columns that begin with ``found_`` or ``gaps_``.
    """
    matches, spans = [], []
    for k in KINDS:
        hit = col(text).rlike(k.pattern)
        matches += [F.when(hit, F.regexp_extract_all(col(text), F.lit(k.pattern), F.lit(0))).alias(f"found_{k.name}"),
                    F.when(hit, F.transform(F.split(col(text), k.pattern, -1), F.length)).alias(f"gaps_{k.name}")]
    for rank, k in enumerate(KINDS):
        spans.append(_spans(k, rank, f"found_{k.name}", f"gaps_{k.name}"))
    return (df.select("*", *matches)
              .select(*[col(c) for c in df.columns],
                      F.sort_array(F.flatten(F.array_compact(F.array(*spans)))).alias(name)))


def _ends(found: str, gaps: str) -> Column:
    """Where each match ends: running sums over the lengths of matches and gaps.

    Sums are collected block by block, since appending to a list copies it. So the time
    for a text of very many matches grows hardly faster than their number.
    """
    def add(ends: Column, step: Column) -> Column:
        return F.concat(ends, F.array(F.element_at(ends, -1) + step))

    def sums(steps: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            before = F.element_at(F.element_at(done, -1), -1)
            return F.concat(done, F.array(F.aggregate(
                F.slice(steps, first, SUM_BLOCK), F.array(before), add, lambda ends: F.slice(ends, 2, SUM_BLOCK))))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(SUM_BLOCK))
        return F.aggregate(firsts, F.array(F.array(F.lit(0))), block,
                           lambda done: F.flatten(F.slice(done, 2, 1 << 30)))

    steps = F.zip_with(found, gaps, lambda match, gap: F.coalesce(F.length(match), F.lit(0)) + gap)
    # Inside a lambda the steps are worked out once, not once per block.
    return F.transform(F.array(steps), sums)[0]


def _spans(kind: Kind, rank: int, found: str, gaps: str) -> Column:
    def span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        return F.struct((end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), value.alias("value"))

    # The text after the last match has an end too, but no match: its value is null and goes.
    return F.when(F.col(found).isNotNull(), F.filter(
        F.zip_with(found, _ends(found, gaps), span), lambda s: F.length(s["value"]) >= kind.least_chars))


def looks_random(value: Column) -> Column:
    """Live credentials hold digits and many different characters; placeholders don't."""
    return value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= 8)


def may_be_secret(kind: Column, value: Column) -> Column:
    """People choose passwords as they like: after a keyword, all but placeholders may be secrets."""
    return F.when(kind == "assign", ~value.rlike(PLACEHOLDER)).otherwise(looks_random(value))


def copy_marks(text: Column) -> Column:
    """One hash per band of a text's MinHash sketch; near copies have at least one in common.

    The sketch is taken from the smallest hashes of the text's word triples, so its cost
    per text is bounded.
    """
    each = words(F.lower(text))
    pairs = F.zip_with(each, F.slice(each, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(each, 3, 1 << 30), lambda a, b: F.xxhash64(a, b))
    sample = F.slice(F.sort_array(F.array_distinct(triples)), 1, SAMPLE)

    def least(hashes: Column, b: Column, row: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, b, F.lit(row))))

    def band(hashes: Column, b: Column) -> Column:
        return F.xxhash64(b, *[least(hashes, b, row) for row in range(BAND_ROWS)])

    # Inside a lambda the sample is worked out once, not once per band.
    return F.transform(F.array(sample), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda b: band(hashes, b)))[0]


def scan(docs: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """Candidates of every row with their hashes, written once for the steps that follow.

    One row per input row: the row without its text as ``document``, ``text_key`` (a hash
    of the text), ``repository``, ``owner``, ``spans`` and, for texts with candidates,
    ``marks`` to find near copies by. Secret values are not stored.
    """
    spark = docs.sparkSession
    rest = docs.select(*[col(c) for c in docs.columns if c != text])
    found = docs.select(whole_row(rest), F.xxhash64(col(text)).alias("text_key"), repository.alias("repository"),
                        owner.alias("owner"), col(text).alias("text"))
    found = with_candidates(found, "text", "spans")
    found = found.withColumn("marks", F.when(F.size("spans") > 0, copy_marks(F.col("text")))).drop("text")
    found = found.withColumn("spans", F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.xxhash64(s["value"]).alias("value_hash"), may_be_secret(s["kind"], s["value"]).alias("possible"))))
    path = shared_folder(spark, "secret-candidates")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _originals(found: DataFrame) -> DataFrame:
    """Per text with near copies: its ``text_key`` and the ``original`` that they all share."""
    marks = found.where(F.size("spans") > 0).select("text_key", F.explode("marks").alias("mark")).distinct()
    return connected_components(marks, "text_key", "mark").select(
        F.col("node").alias("text_key"), F.col("component").alias("original"))


def _independent(held: DataFrame, holder: str, name: str) -> DataFrame:
    """Per candidate hash, the number of holders that don't just repost each other's documents.

    A holder with a document of its own counts. A document of several holders adds one
    only if none of them counts already. There is one row per value, document and holder
    throughout, so a document that very many repost needs no more memory than others.
    """
    rows = held.select("value_hash", "original", F.struct(holder).alias("holder")).distinct()
    documents = rows.groupBy("value_hash", "original").agg(F.count(F.lit(1)).alias("n"), F.min("holder").alias("holder"))
    own = documents.where("n = 1").select("value_hash", "holder").distinct()
    known = rows.join(own, ["value_hash", "holder"], "left_semi").select("value_hash", "original").distinct()
    shared = documents.where("n > 1").join(known, ["value_hash", "original"], "left_anti").select("value_hash", "holder")
    return own.unionByName(shared.distinct()).groupBy("value_hash").agg(F.count(F.lit(1)).alias(name))


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate hash: independent repositories and owners, and whether it may be a secret.

    Nulls count as one more repository or owner. Repeats collapse before the shuffle, so
    a credential in a third of all rows sends one row per text, owner and task.
    """
    each = (found.where(F.size("spans") > 0)
                 .select("text_key", "repository", "owner", F.explode("spans").alias("s"))
                 .select("text_key", "repository", "owner", F.col("s.value_hash").alias("value_hash"),
                         F.col("s.possible").alias("possible")).distinct())
    held = (each.join(_originals(found), "text_key", "left")
                .select("value_hash", "possible", F.coalesce("original", "text_key").alias("original"),
                        "repository", "owner").distinct())
    # Several counts follow, each over the same rows.
    path = shared_folder(found.sparkSession, "secret-holders")
    held.write.parquet(path)
    held = found.sparkSession.read.schema(held.schema).parquet(path)
    return (held.groupBy("value_hash").agg(F.max("possible").alias("possible"))
                .join(_independent(held, "repository", "n_repositories"), "value_hash")
                .join(_independent(held, "owner", "n_owners"), "value_hash"))


def judged_values(found: DataFrame, most_owners: int = 2, most_repositories: int = 3) -> DataFrame:
    """``ownership`` with ``live``: possible secrets of at most so many owners and repositories."""
    few = (F.col("n_owners") <= most_owners) & (F.col("n_repositories") <= most_repositories)
    return ownership(found).withColumn("live", few & F.col("possible"))


def _per_text(found: DataFrame, values: DataFrame) -> DataFrame:
    """Per text with candidates: for each span in order, its value's hash, both counts and ``live``."""
    held = (found.where(F.size("spans") > 0)
                 .select("text_key", F.posexplode("spans.value_hash").alias("place", "value_hash")).distinct())
    value = F.struct("place", "value_hash", "n_repositories", "n_owners", "live")
    return (held.join(values, "value_hash").groupBy("text_key")
                .agg(F.sort_array(F.collect_list(value)).alias("values")))


def classify(docs: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """``scan`` with ``values``: for each of a row's spans, in order, both counts and ``live``."""
    found = scan(docs, text, repository, owner)
    values = _per_text(found, judged_values(found))
    kind = values.schema["values"].dataType.simpleString()
    return (found.join(values, "text_key", "left")
                 .withColumn("values", F.coalesce("values", F.array().cast(kind))))


def mask_live(docs: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """``docs`` with every owner-specific credential in ``text`` replaced by a mask.

    All places that hold such a value are masked, named or not, but passwords that could be
    part of a word only where they stand alone; widely copied examples stay. Rows, their order of columns and all other values are unchanged. Only texts
    with a candidate are shuffled; the others pass straight through.
    """
    suspect = F.coalesce(F.greatest(*[col(text).rlike(k.pattern) for k in KINDS]), F.lit(False))
    found = scan(docs.where(suspect), text, repository, owner)
    live = _per_text(found, judged_values(found)).select("text_key", F.col("values.live").alias("live"))
    held = with_candidates(
        docs.where(suspect).select(whole_row(docs), F.xxhash64(col(text)).alias("text_key"), col(text).alias("text")),
        "text", "spans").drop("text").join(live, "text_key", "left")
    # Longer values first, so a value that holds another one is masked whole.
    held = held.withColumn("found", F.array_sort(
        F.array_distinct(F.array_compact(F.zip_with("spans", "live", lambda s, live: F.when(live, s["value"])))),
        lambda a, b: F.length(b) - F.length(a)))

    def without(body: Column, value: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), value, F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(looks_random(value), F.replace(body, value, F.lit(MASK))).otherwise(
            F.regexp_replace(body, alone, F.lit(MASK)))

    body = F.col("document").getField(text)
    masked = F.when(F.size("found") > 0, F.aggregate("found", body, without)).otherwise(body)
    held = held.select(*[masked.alias(c) if c == text else F.col("document").getField(c).alias(c)
                         for c in docs.columns])
    return docs.where(~suspect).unionByName(held)


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas; ``kinds`` leaves out all others."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(list(kinds))) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_list(values: Column) -> Column:
    """For each span in order, its value's counts as ``repositories:owners``, joined by commas."""
    return F.array_join(F.transform(values, lambda v: F.concat_ws(
        ":", v["n_repositories"].cast("string"), v["n_owners"].cast("string"))), ",")


def count_live(values: Column) -> Column:
    """How many different values may be live."""
    return F.size(F.array_distinct(F.transform(F.filter(values, lambda v: v["live"]), lambda v: v["value_hash"])))
