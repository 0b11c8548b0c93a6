"""Remove boilerplate lines by template mining, using only built-in Spark functions.

Parsing follows the fixed-depth tree of Drain (He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree", 2017). Tokens containing a digit, email address or URL are masked first; the masked line is called its shape.
Each line is then routed to a leaf by its token count and leading tokens. Drain merges the lines of a leaf sequentially,
so its result depends on their order. This module uses token support within the leaf instead: a token is constant if it
is about as frequent at its position as most tokens in its line, and is a variable field otherwise. Each line is also
assigned to the most frequent similar template in its leaf, which merges variants that have a rare field value or an
edit at a position where no other line differs.

Lines in a leaf with too few documents, or with a single shape, are never exploded into token rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.frames import ROW_COLUMN, document_key, pack, unpack
from roadledger.operators.joins import Lookup, pair_rows, salted_join
from roadledger.sources.scratch import stage, stage_with_metrics

WILDCARD = "<*>"
_VARIABLE_FIELD_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"
_NEEDS_NORMALISING_PATTERN = r"[0-9@:\t\x0B\f\r]"
_MAX_SMALL_LEAF_SHAPES = 100


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for generalising lines into templates.

    ``leading_tokens`` is the depth of the tree below the token count. ``similarity`` is the minimum fraction of the
    remaining tokens that a template retains, and a line matches any template in its leaf that has that fraction of them
    at the same positions. A template is recurring if it appears in at least ``min_docs`` documents. The default of two
    catches a repeated passage whether it is one long line or many short ones.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_docs: int = 2


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines with a recurring template from ``text_col``, and add ``n_lines`` and ``dropped_lines``.

    Text is split on line feeds. ``n_lines`` is the line count before removal, and ``dropped_lines`` holds the
    zero-based numbers of the removed lines. With ``keep_first``, a template's lines are kept in the document with the
    smallest id, so one copy of duplicated text is retained.

    Every row is returned, with an empty text if all its lines are removed. Blank lines are always kept, and a null text
    stays null and has no lines. A document is a distinct (id, text) pair, so duplicate rows count once and get the same
    result. A null id sorts first. Repeats within a single document do not make a template recurring.
    """
    lines = _parse_lines(
        docs.select(
            document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
        ),
        tree,
    )
    line_index = stage_with_metrics(lines.select("doc", "line_no", "leaf", "shape"))
    shapes = _find_candidate_shapes(line_index.table, tree)
    mined = stage(_mine_templates(lines, shapes.where(F.col("leaf_shapes") > 1), tree))
    templates = shapes.join(mined.select("shape", "template"), "shape", "left")
    templates = templates.where(
        F.col("template").isNotNull() | (F.col("docs") >= tree.min_docs)
    )
    templates = stage(
        templates.select("shape", F.coalesce("template", "shape").alias("template"))
    )

    occurrences = stage(
        salted_join(line_index.table, templates, ["shape"]).select(
            "doc", "line_no", "shape", "template"
        )
    )
    line_index.discard()
    occurrences = occurrences.unionByName(
        Lookup.of(_find_best_templates(mined, occurrences)).join_to(
            occurrences.drop("template"), ["shape"]
        )
    )
    stats = occurrences.groupBy("template").agg(
        F.count_distinct("doc").alias("docs"), F.min("doc").alias("first_doc")
    )
    lines_to_drop = salted_join(
        occurrences, stage(stats.where(F.col("docs") >= tree.min_docs)), ["template"]
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(F.col("doc") != F.col("first_doc"))
    removals = stage(
        lines_to_drop.groupBy("doc").agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )
    )

    rows = pack(docs, doc=document_key(id_col, text_col))
    rows = salted_join(rows, removals.hint("shuffle_hash"), ["doc"], "left")
    rows = rows.withColumn("lines", F.split(F.col(ROW_COLUMN)[text_col], "\n"))
    cleaned_text = F.when(
        F.col("dropped").isNull(), F.col(ROW_COLUMN)[text_col]
    ).otherwise(_join_remaining_lines(F.col("lines"), F.col("dropped")))
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")
    return unpack(
        rows,
        {
            text_col: cleaned_text,
            "n_lines": n_lines,
            "dropped_lines": F.coalesce("dropped", F.array()),
        },
    )


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return non-blank lines with their ``masked`` text, its hash (``shape``) and their tree path hash (``leaf``)."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.col("line")
    normalised = F.regexp_replace(
        F.regexp_replace(line, _VARIABLE_FIELD_PATTERN, WILDCARD), r"\s+", " "
    )
    # Most lines need neither replacement, and checking first is far cheaper than running them.
    masked = F.trim(
        F.when(
            line.rlike(_NEEDS_NORMALISING_PATTERN) | line.contains("  "), normalised
        ).otherwise(line)
    )
    lines = lines.where(line.rlike(r"\S")).select(
        "doc", "line_no", masked.alias("masked")
    )
    n_tokens = (
        F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "))) + 1
    )
    leaf = F.xxhash64(n_tokens, F.substring_index("masked", " ", tree.leading_tokens))
    return lines.withColumns({"leaf": leaf, "shape": F.xxhash64("masked")})


def _find_candidate_shapes(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the shapes in leaves with enough documents for a template to recur, with ``docs`` and ``leaf_shapes``."""
    shapes = stage_with_metrics(
        lines.groupBy("leaf", "shape").agg(
            F.count_distinct(F.xxhash64("doc")).alias("docs")
        )
    )
    leaves = shapes.table.groupBy("leaf").agg(
        F.sum("docs").alias("all_docs"), F.count("*").alias("leaf_shapes")
    )
    frequent_leaves = stage(
        leaves.where(F.col("all_docs") >= tree.min_docs).drop("all_docs")
    )
    candidates = stage(salted_join(shapes.table, frequent_leaves, ["leaf"]))
    shapes.discard()
    return candidates


def _mine_templates(
    lines: DataFrame, shapes: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Count token support and apply ``_generalise_shapes`` to each shape that has tokens beyond the leading ones."""
    is_large_leaf = F.col("leaf_shapes") > _MAX_SMALL_LEAF_SHAPES
    shape_lookup = Lookup.of(
        shapes.select("shape", "docs", is_large_leaf.alias("crowded"))
    )
    shape_texts = stage(
        shape_lookup.join_to(
            lines.select("leaf", "shape", "masked"), ["shape"]
        ).distinct()
    )

    # Shuffle small leaves once, before exploding their lines, so that all token counting is partition-local.
    small_leaf_cells = _explode_token_cells(
        shape_texts.where(~F.col("crowded")).repartition("leaf"), tree
    )
    small_leaf_support = small_leaf_cells.withColumn(
        "votes", F.sum("docs").over(Window.partitionBy("cell", "leaf"))
    )
    large_leaf_cells = _explode_token_cells(shape_texts.where("crowded"), tree)
    support = (
        large_leaf_cells.groupBy("cell")
        .agg(F.sum("docs").alias("votes"))
        .where(F.col("votes") >= tree.min_docs)
    )
    return _generalise_shapes(small_leaf_support, tree).union(
        _generalise_shapes(Lookup.of(support).join_to(large_leaf_cells, ["cell"]), tree)
    )


def _explode_token_cells(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Explode the ``width`` tokens after the leading ones into rows; ``cell`` is a hash of leaf, position and token."""
    tokens = shapes.select(
        "leaf", "shape", "docs", F.split("masked", " ").alias("tokens")
    )
    width = (F.size("tokens") - tree.leading_tokens).alias("width")
    token_rows = tokens.select("leaf", "shape", "docs", width, "tokens")
    token_rows = token_rows.select(
        "leaf", "shape", "docs", "width", F.posexplode("tokens").alias("place", "token")
    )
    cell = F.xxhash64("leaf", "place", "token").alias("cell")
    return token_rows.where(F.col("place") >= tree.leading_tokens).select(
        "leaf", "shape", "docs", "width", cell
    )


def _generalise_shapes(cell_support: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build each shape's template from the tokens with the highest support (``votes``).

    A template keeps as many top tokens as ``similarity`` requires, plus any with over half the lowest support among
    them. A token with support below ``min_docs`` cannot be part of a recurring template, and shapes with too many such
    tokens are dropped. ``template`` is a hash of the retained tokens and ``kept`` is their count. ``cells`` lists the
    frequent tokens shared with other shapes, most frequent first; a template must contain ``needed`` of them to match.
    """
    frequent = cell_support.where(F.col("votes") >= tree.min_docs)
    ranked = F.sort_array(F.collect_list(F.struct("votes", "cell")), asc=False).alias(
        "ranked"
    )
    min_tokens = F.greatest(
        F.ceil(F.round(F.col("width") * tree.similarity, 6)), F.lit(1)
    ).cast("int")
    shapes = (
        frequent.groupBy("shape", "leaf", "width", "docs")
        .agg(ranked)
        .where(F.size("ranked") >= min_tokens)
    )
    shapes = shapes.withColumn("bar", F.try_element_at("ranked", min_tokens)["votes"])
    constant = F.filter("ranked", lambda token: 2 * token["votes"] > F.col("bar"))
    shared = F.filter("ranked", lambda token: token["votes"] > F.col("docs"))
    shapes = shapes.withColumns(
        {"constant": constant["cell"], "cells": shared["cell"], "needed": min_tokens}
    )
    template = F.xxhash64("constant").alias("template")
    return shapes.select(
        "leaf", "shape", template, F.size("constant").alias("kept"), "cells", "needed"
    )


def _find_best_templates(mined: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each ``shape``'s best matching ``template`` among those in another document, unless it is its own.

    Templates are ranked by document count, with ties broken by first occurrence. Two identically ordered lists with
    ``needed`` cells in common must share one at position ``needed`` or later, so joining on those cells (the rarest)
    finds every match.
    """
    shapes = mined.where(F.size("cells") >= F.col("needed"))
    # Skip leaves with a single template, where a shape can only match its own.
    mixed = (
        shapes.groupBy("leaf")
        .agg((F.min("template") != F.max("template")).alias("mixed"))
        .where("mixed")
    )
    shapes = stage(
        Lookup.of(mixed.select("leaf"))
        .join_to(shapes, ["leaf"], "left_semi")
        .drop("leaf")
    )
    by_template = (
        Lookup.of(shapes.select("shape"))
        .join_to(occurrences, ["shape"], "left_semi")
        .groupBy("template")
    )
    first_seen = F.min(F.struct("doc", "line_no")).alias("first")
    ranks = by_template.agg(
        F.struct(
            (-F.count_distinct("doc")).alias("minus_docs"), first_seen, "template"
        ).alias("own")
    )
    shapes = stage(Lookup.of(ranks).join_to(shapes, ["template"]))
    constants = shapes.select(
        F.col("own").alias("rank"),
        F.slice("cells", 1, F.col("kept")).alias("constant"),
        "needed",
    )
    templates = Lookup.of(constants.distinct())

    def explode_rarest(cells_col: str) -> Column:
        return F.explode(F.slice(cells_col, F.col("needed"), F.size(cells_col))).alias(
            "cell"
        )

    def filter_matches(candidates: DataFrame) -> DataFrame:
        pairs = templates.select("rank", "constant").join_to(
            shapes.join(candidates, "shape"), ["rank"]
        )
        in_other_doc = (F.col("rank.minus_docs") < -1) | (
            F.col("rank.first.doc") != F.col("own.first.doc")
        )
        is_similar = F.size(F.array_intersect("cells", "constant")) >= F.col("needed")
        return pairs.where(in_other_doc & is_similar).select("shape", "own", "rank")

    best_rank = F.min("rank").alias("rank")
    postings = templates.table.select("rank", explode_rarest("constant"))
    # A shape that matches its top candidate needs no other, which avoids comparing many variants pairwise.
    top_candidates = Lookup.of(postings.groupBy("cell").agg(best_rank)).join_to(
        shapes.select("shape", explode_rarest("cells")), ["cell"]
    )
    top_matches = stage(filter_matches(top_candidates.groupBy("shape").agg(best_rank)))
    probes = stage(
        shapes.join(top_matches, "shape", "left_anti").select(
            "shape", explode_rarest("cells")
        )
    )
    fallback_matches = filter_matches(
        pair_rows(probes, postings, ["cell"]).select("shape", "rank").distinct()
    )
    matches = top_matches.unionByName(
        fallback_matches.groupBy("shape", "own").agg(best_rank)
    )
    return matches.where(F.col("rank.template") != F.col("own.template")).select(
        "shape", "rank.template"
    )


def _join_remaining_lines(lines: Column, dropped: Column) -> Column:
    """Concatenate the lines that were not dropped. Slicing between dropped lines keeps this linear in line count."""
    lower_bounds = F.array_prepend(dropped, -1)
    upper_bounds = F.array_append(dropped, F.size(lines))
    segments = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
    )
    return F.array_join(F.flatten(segments), "\n")
