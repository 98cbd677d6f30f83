"""Document fingerprints: Merkle trees over the paragraphs and sections of a text.

The leaves are phrases: words up to a punctuation mark, ``PHRASE_WORDS`` at most.  Long runs
without spaces, as in Chinese, end a leaf after frequent characters instead.  A
paragraph is a line, and its 128-bit hash is taken over its leaves' hashes.  ``SECTION_PARAGRAPHS``
paragraphs make a section, and the root is a digest of the section hashes: equal roots
mean equal texts.  Where roots differ, only differing sections need a look to find the
edited paragraphs, and the leaves tell how much two texts have in common.

Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.ordering import slice_edges, slice_number

SECTION_PARAGRAPHS = 8
PHRASE_WORDS = 12
_PHRASE = rf"(?:\S*[^\s.!?,;:|][ \t]+){{0,{PHRASE_WORDS - 1}}}\S+"
#: White space is a leaf too, except for one space between phrases, so that the leaves hold the whole text.
_LEAF = rf"{_PHRASE}|\s{{2,}}|[^\S ]|^ | \z"
#: Longer phrases are cut into pieces: up to one of these punctuation marks and frequent
#: characters, ``PIECE_CHARS`` at most.  Both copies of a passage are cut at the same places.
LONG_PHRASE = 256
PIECE_CHARS = 64
_ENDS = "。！？，；：、的是了のはにをe7Q/"
_PIECE = rf"(?s)[^{_ENDS}]{{0,{PIECE_CHARS - 1}}}[{_ENDS}]|.{{1,{PIECE_CHARS}}}"
#: Documents are put in order in slices of about this many.
SLICE_ROWS = 1000


def leaves(text: Column) -> Column:
    """The leaves of every paragraph, an array for each paragraph."""
    pieces = lambda x: F.when(F.char_length(x) > LONG_PHRASE, F.regexp_extract_all(x, F.lit(_PIECE), F.lit(0))).otherwise(F.array(x))
    return F.transform(F.split(text, "\n"), lambda p: F.flatten(F.transform(F.regexp_extract_all(p, F.lit(_LEAF), F.lit(0)), pieces)))


def paragraphs(text: Column) -> Column:
    """The hash of every paragraph, 128 bits as hex digits."""
    return F.transform(leaves(text), lambda p: F.md5(F.array_join(F.transform(p, lambda x: F.md5(x)), "")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def counted_leaves(text: Column) -> Column:
    """All leaves of a text as distinct hashes: equal leaves are numbered (none for an empty text)."""

    def number(found: Column, starts: Column) -> Column:
        end = lambda i: F.coalesce(F.get(starts, i + 1), F.size(found)) - 1
        return F.flatten(F.transform(starts, lambda a, i: F.transform(F.sequence(a, end(i)), lambda at: F.xxhash64(F.get(found, at), at - a))))

    def first_places(found: Column) -> Column:
        return F.array_compact(F.transform(found, lambda x, i: F.when(F.get(found, i - 1) == x, F.lit(None)).otherwise(i)))

    return _with(F.sort_array(F.transform(F.flatten(leaves(text)), lambda x: F.xxhash64(x))), lambda found: _with(first_places(found), lambda starts: number(found, starts)))


def sections(hashes: Column) -> Column:
    """The hash of every section, given the paragraphs' hashes."""
    count = F.ceil(F.size(hashes) / F.lit(SECTION_PARAGRAPHS)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.md5(F.array_join(F.slice(hashes, i * SECTION_PARAGRAPHS + 1, F.lit(SECTION_PARAGRAPHS)), ""))
    )


def root(hashes: Column) -> Column:
    """The fingerprint: 128 bits, as hex digits, over all section hashes."""
    return F.left(F.sha2(F.array_join(sections(hashes), ""), 256), F.lit(32))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Numbers (from 0) of the paragraphs that differ, given two trees' paragraph hashes.

    Only sections with different hashes are opened.  Paragraphs that one text lacks differ.
    """
    old, new = sections(before), sections(after)
    changed = F.filter(F.sequence(F.lit(0), F.greatest(F.size(old), F.size(new)) - 1), lambda i: ~F.get(old, i).eqNullSafe(F.get(new, i)))
    last = F.greatest(F.size(before), F.size(after)) - 1
    places = F.flatten(
        F.transform(changed, lambda i: F.sequence(i * SECTION_PARAGRAPHS, F.least(i * SECTION_PARAGRAPHS + SECTION_PARAGRAPHS - 1, last)))
    )
    return F.filter(places, lambda i: ~F.get(before, i).eqNullSafe(F.get(after, i)))


def likeness(one: Column, two: Column) -> Column:
    """The share of leaves that two texts have in common, in any order, 0 to 1; 1 if neither has any."""
    total = F.size(one) + F.size(two)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, two)) / total)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` with ``next_text`` and ``next_leaves``, those of the next lower ``doc_id``.

    After the lowest comes the highest.  Rows with the same ``doc_id`` follow each other
    in a fixed order, and rows without one come last.  Each slice of the order is a
    group of its own; it also receives a copy of the row that follows it.
    """
    edges = slice_edges(docs, "doc_id", SLICE_ROWS)
    count = max(1, len(edges))
    docs = docs.withColumn("slice", slice_number(F.col("doc_id"), edges))
    tops = dict(docs.groupBy("slice").agg(F.max("doc_id")).collect())
    top = F.get(F.array(*[F.lit(tops.get(i)).cast("bigint") for i in range(count)]), F.col("slice"))
    own = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("slice") + 1) % count).alias("slice"), F.lit(True).alias("guest"))
    order = Window.partitionBy("slice").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "text")
    return (
        docs.withColumn("place", F.explode(F.when(F.col("doc_id").eqNullSafe(top), F.array(own, guest)).otherwise(F.array(own))))
        .drop("slice")
        .select("*", "place.*")
        .drop("place")
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_leaves", F.lead("leaves").over(order))
        .where(~F.col("guest"))
        .drop("slice", "guest")
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and what they tell about the edit.

    The edited copy has its last half replaced by the beginning of the next document
    (see ``with_next``).  A NULL text is the empty one.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited copy and to the next document) and
    ``first_edited_paragraph`` (NULL if the edit changed nothing).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        with_next(texts.withColumn("leaves", counted_leaves(F.col("text"))))
        .withColumn("edited", edited)
        .withColumn("before", paragraphs(F.col("text")))
        .withColumn("after", paragraphs(F.col("edited")))
        .withColumn("edited_leaves", counted_leaves(F.col("edited")))
        .select(
            "doc_id",
            F.char_length("text").cast("bigint").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            root(F.col("before")).alias("fingerprint"),
            root(F.col("after")).alias("edited_fingerprint"),
            likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
            likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
            F.get(edited_paragraphs(F.col("before"), F.col("after")), F.lit(0)).alias("first_edited_paragraph"),
        )
    )
