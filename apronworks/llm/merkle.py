"""Merkle trees over the paragraphs and sections of texts, using only DataFrame functions.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at an empty
paragraph or after one whose hash is below a threshold (about a quarter of paragraphs). Inserting a
paragraph therefore changes only its own branch. The leaves are sentences, so partial similarity can
also be measured for texts that consist of one long paragraph.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

_HASH_CHARS = 64
_SECTION_BOUNDARY_THRESHOLD = "4"
_SENTENCE_BOUNDARY_PATTERN = "(?<=[.!?] )"


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of root ``hash`` and ``sections``. Equal roots imply equal texts.

    A section has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, ``sentences``, a zero-based
    ``number`` in the text, and ``n_chars`` including the line feed. A sentence has a ``hash`` and ``n_chars``.
    Hashes are hex SHA-256, tagged by level. Null text is treated as empty: a single empty paragraph.
    """

    def make_node_builder(
        level: str, children_field: str, *extra_fields: Column
    ) -> Callable[[Column], Column]:
        return lambda children: struct(
            _hash_node(level, children["hash"]),
            children.alias(children_field),
            *extra_fields
        )

    def build_leaf(sentence: Column) -> Column:
        return struct(
            _hash_node("sentence", sentence), length(sentence).alias("n_chars")
        )

    def build_paragraph(line: Column, index: Column) -> Column:
        leaves = transform(
            split(concat(line, lit("\n")), _SENTENCE_BOUNDARY_PATTERN), build_leaf
        )
        extra_fields = index.alias("number"), (length(line) + 1).alias("n_chars")
        return _evaluate_once(
            leaves, make_node_builder("paragraph", "sentences", *extra_fields)
        )

    def build_sections(paragraphs: Column) -> Column:
        def is_section_end(node: Column) -> Column:
            is_last = node.number == size(paragraphs) - 1
            return (
                is_last
                | (node.n_chars == 1)
                | (node.hash < _SECTION_BOUNDARY_THRESHOLD)
            )

        def split_sections(section_ends: Column) -> Column:
            def slice_section(end: Column, index: Column) -> Column:
                previous_end = coalesce(get(section_ends, index - 1), lit(-1))
                return F.slice(paragraphs, previous_end + 2, end - previous_end)

            return transform(section_ends, slice_section)

        return transform(
            _evaluate_once(
                F.filter(paragraphs, is_section_end)["number"], split_sections
            ),
            make_node_builder("section", "paragraphs"),
        )

    lines = split(coalesce(text, lit("")), "\n")
    return _evaluate_once(
        _evaluate_once(transform(lines, build_paragraph), build_sections),
        make_node_builder("text", "sections"),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity (0 to 1) of two trees' sentence sets, weighted by character count.

    Each distinct sentence counts once, regardless of frequency or position.
    """

    def get_leaf_keys(tree: Column) -> Column:
        sentences = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
        return transform(
            sentences, lambda leaf: concat(leaf.hash, leaf.n_chars.cast("string"))
        )

    def count_chars(leaf_keys: Column) -> Column:
        def add_length(acc: Column, leaf_key: Column) -> Column:
            return acc + substr(leaf_key, lit(_HASH_CHARS + 1)).cast("long")

        return aggregate(leaf_keys, lit(0).cast("long"), add_length)

    left_keys = get_leaf_keys(left)
    right_keys = get_leaf_keys(right)
    total_chars = count_chars(array_distinct(left_keys)) + count_chars(
        array_distinct(right_keys)
    )
    return when(left["hash"] == right["hash"], 1.0).otherwise(
        2 * count_chars(array_intersect(left_keys, right_keys)) / total_chars
    )


def fingerprint_documents(documents_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with the ``hash`` and ``sections`` of its :func:`merkle_tree`."""
    return documents_df.select("doc_id", inline(array(merkle_tree(col("text")))))


def diff_fingerprints(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two outputs of :func:`fingerprint_documents` by ``doc_id``, without reading the texts.

    Returns the paragraphs present in only one version: ``doc_id``, ``change`` ('removed' or 'added'),
    and the ``section``, ``paragraph`` and ``n_chars`` in that version. Only subtrees whose hashes
    differ are expanded. A document present on only one side is reported as entirely removed or added.
    Matching on ``doc_id`` is null-safe, and duplicate rows count once.
    """

    def filter_unmatched(nodes_df: DataFrame) -> DataFrame:
        hash_window = Window.partitionBy("doc_id", "hash")
        return nodes_df.withColumn(
            "lone",
            F.min("change").over(hash_window) == F.max("change").over(hash_window),
        ).filter("lone")

    def tag_change(trees_df: DataFrame, change: str) -> DataFrame:
        return trees_df.select(
            "doc_id", "hash", "sections", lit(change).alias("change")
        )

    roots_df = (
        tag_change(before_df, "removed")
        .union(tag_change(after_df, "added"))
        .dropDuplicates(["doc_id", "hash", "change"])
    )
    sections_df = filter_unmatched(roots_df).select(
        "doc_id", "change", posexplode("sections").alias("section", "branch")
    )
    sections_df = sections_df.select("doc_id", "change", "section", "branch.*")
    paragraphs_df = filter_unmatched(sections_df).select(
        "doc_id", "change", "section", inline("paragraphs")
    )
    return filter_unmatched(paragraphs_df).select(
        "doc_id", "change", "section", col("number").alias("paragraph"), "n_chars"
    )


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat_ws(":", lit(level), content), 256).alias("hash")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]
