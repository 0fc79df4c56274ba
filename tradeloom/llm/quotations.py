"""Reconstructs email or forum threads from quoted text alone and renders them as chat transcripts.

A line's quote level is its number of leading ``>`` markers. Each level of a message is split into sentences, which
are hashed ignoring case, whitespace and punctuation, so quotations still match after rewrapping or trimming. A
quotation is attributed to the earlier message whose unquoted text overlaps it the most.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc_nulls_last,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tradeloom.functions import named, with_computed
from tradeloom.llm.columns import text_or_empty
from tradeloom.operators.joins import join, lookup, union_all
from tradeloom.operators.paths import find_chain_roots
from tradeloom.operators.running import (
    RunningAggregate,
    with_row_numbers,
    with_running_aggregates,
)
from tradeloom.sources.scratch import materialize

# Matches a line such as "On Monday, Sam wrote:" before a quotation, in English, French, German or Spanish.
ATTRIBUTION_PATTERN = r"(?m)^.*\b(?:wrote|writes|a écrit ?|schrieb[^:\n]{0,200}|escribió):[ \t]*\n(?=\s*>)"
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s|[。\n]"
_CONVERSATION_COLUMNS = ("conversation_id", "turn", "depth", "parent_id")
_QUOTATION_KEYS = ["id", "sent", "level"]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a single chat turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    default_role: str = "user"

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. Delimiters in the role or text are escaped with a space to prevent turn injection."""
        parts = [coalesce(role, lit(self.default_role)), text_or_empty(text)]
        for delimiter in filter(
            None, (self.before_role.strip(), self.after_text.strip())
        ):
            parts = [
                replace(part, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
                for part in parts
            ]
        return concat(
            lit(self.before_role),
            parts[0],
            lit(self.before_text),
            parts[1],
            lit(self.after_text),
        )


def find_reply_links(
    messages: DataFrame,
    id_column: str = "message_id",
    sent_column: str = "sent",
    text_column: str = "text",
) -> DataFrame:
    """Return ``id`` and ``parent_id`` for each message that quotes an earlier one. Send times are cast to bigint.

    A quote level's source is the earlier message whose unquoted sentences match the most characters, provided they
    cover more than half. Ties are broken by latest time, then highest id. The parent is the source of the shallowest
    matched level, so a parent missing from the corpus falls back to the nearest quoted ancestor. Messages with a
    null id or send time are ignored.

    The latest source of each quoted sentence is scored first. Its other sources are scored only if one could still
    rank higher, which avoids a join explosion on boilerplate such as a common disclaimer.
    """
    passages = materialize(_passages(messages, id_column, sent_column, text_column))
    source_passages = passages.filter("level = 0").selectExpr(
        "passage", "struct(sent, id) AS source"
    )
    quoted_passages = materialize(_find_quoted_passages(passages))
    candidate_passages = quoted_passages.filter("2 * reach > all_chars")
    initial_matches = materialize(
        _select_best_sources(
            candidate_passages.withColumnRenamed("latest", "source"),
            quoted_passages,
            source_passages,
        )
    )
    unresolved = lookup(
        candidate_passages.filter("writers > 1"), initial_matches, _QUOTATION_KEYS
    ).filter(
        "best IS NULL OR reach > best.held OR (reach = best.held AND latest > best.source)"
    )
    other_candidates = join(
        unresolved.select(*_QUOTATION_KEYS, "passage"),
        source_passages,
        ["passage"],
        where="source.sent < sent",
    )
    return (
        union_all(
            [
                initial_matches,
                _select_best_sources(
                    other_candidates, quoted_passages, source_passages
                ),
            ]
        )
        .groupBy("id")
        .agg(*named(parent_id="max_by(best.source.id, struct(-level, best))"))
    )


def build_conversations(
    messages: DataFrame,
    id_column: str = "message_id",
    sent_column: str = "sent",
    text_column: str = "text",
) -> DataFrame:
    """Strip quoted text from every row and add ``conversation_id``, ``turn``, ``depth`` and ``parent_id``.

    ``conversation_id`` is the id of the root message. Turns are numbered from 0 by reply depth, send time, id and
    text hash, so each follows its parent. Null text becomes empty. A message with no parent starts a conversation,
    and messages with a null id share a null ``conversation_id``. Duplicate rows get separate turns. Other columns
    are preserved unless they collide with one of the four new names.
    """
    links = materialize(find_reply_links(messages, id_column, sent_column, text_column))
    roots = find_chain_roots(links.selectExpr("id AS node", "parent_id AS target"), [])
    unquoted_lines = F.filter(
        _parse_quote_levels(text_or_empty(text_column)), lambda line: line["level"] == 0
    )["text"]
    unquoted_df = messages.withColumn(
        text_column, btrim(array_join(unquoted_lines, "\n"), lit(" \t\n"))
    )
    keyed_df = unquoted_df.select(
        struct(
            *(
                unquoted_df[i]
                for i, name in enumerate(unquoted_df.columns)
                if name not in _CONVERSATION_COLUMNS
            )
        ).alias("row"),
        *named(
            id=col(id_column),
            sent=_cast_time_to_bigint(sent_column),
            tie_break=xxhash64(text_column),
        ),
    )
    threaded_df = lookup(
        keyed_df, lookup(links, roots, {"id": "node"}), ["id"]
    ).selectExpr(
        "* EXCEPT (root, hops)",
        "coalesce(root, id) AS conversation_id",
        "coalesce(hops, 0) AS depth",
    )
    reply_order = ["depth", "sent", "id", "tie_break"]
    numbered_df = with_row_numbers(
        materialize(threaded_df), ["conversation_id"], reply_order, "number"
    )
    return numbered_df.selectExpr(
        "conversation_id", "number - 1 AS turn", "depth", "parent_id", "row.*"
    )


def render_chat_transcripts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation as a ``chat`` string, splitting long ones into multiple rows numbered by ``part``."""
    rendered = template.render(col(role_column), col(text_column))
    sorted_turns = array_sort(collect_list(struct("turn", rendered.alias("rendered"))))
    parts = turns.groupBy(
        "conversation_id", expr(f"turn DIV {turns_per_part}").alias("part")
    )
    return parts.agg(
        *named(n_turns="count(*)", chat=array_join(sorted_turns["rendered"], ""))
    )


def _find_quoted_passages(passages: DataFrame) -> DataFrame:
    """Find quoted sentences that appear unquoted in earlier messages.

    ``writers`` counts those sources, ``latest`` is the most recent, and ``all_chars`` is the quote level's length.
    ``reach`` is an upper bound on matched characters for a source with none of the quotation's rarer sentences.
    """
    prior_source_aggs = {
        "latest": RunningAggregate(
            F.max, "if(level = 0, struct(sent, id), NULL)", "before"
        ),
        "writers": RunningAggregate(F.sum, "if(level = 0, 1L, NULL)", "before"),
    }
    quoted_passages = with_running_aggregates(
        passages, ["passage"], col("sent"), prior_source_aggs
    ).filter("level > 0")
    quotation_window = Window.partitionBy(*_QUOTATION_KEYS)
    frequency_window = quotation_window.orderBy(desc_nulls_last("writers"), "passage")
    char_totals = {
        "all_chars": F.sum("chars").over(quotation_window),
        "reach": F.sum("chars").over(frequency_window),
    }
    return quoted_passages.withColumns(char_totals).filter("writers > 0")


def _select_best_sources(
    candidates: DataFrame, quoted_passages: DataFrame, source_passages: DataFrame
) -> DataFrame:
    """Select each quotation's ``best`` match with over 50% overlap, as matched characters (``held``) and ``source``."""
    candidate_pairs = (
        candidates.filter("source.id <> id")
        .select(*_QUOTATION_KEYS, "source")
        .distinct()
    )
    matched_passages = join(
        join(candidate_pairs, quoted_passages, _QUOTATION_KEYS),
        source_passages,
        ["passage", "source"],
        "left_semi",
    )
    return (
        matched_passages.groupBy(*_QUOTATION_KEYS, "all_chars", "source")
        .agg(*named(held="sum(chars)"))
        .filter("2 * held > all_chars")
        .groupBy(*_QUOTATION_KEYS)
        .agg(*named(best="max(struct(held, source))"))
    )


def _cast_time_to_bigint(column: str) -> Column:
    return col(column).cast("bigint")


def _parse_quote_levels(text: Column) -> Column:
    """Drop attribution lines and parse each remaining line into its quote ``level`` and unprefixed ``text``."""
    cleaned = regexp_replace(
        replace(text, lit("\r\n"), lit("\n")), ATTRIBUTION_PATTERN, ""
    )
    return transform(
        split(cleaned, "\n"),
        lambda line: struct(
            regexp_count(
                regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">")
            ).alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        ),
    )


def _passages(
    messages: DataFrame, id_column: str, sent_column: str, text_column: str
) -> DataFrame:
    """Return the hash (``passage``) and length (``chars``) of each distinct sentence per message and ``level``."""
    df = messages.select(
        *named(
            id=col(id_column),
            sent=_cast_time_to_bigint(sent_column),
            text=col(text_column),
        )
    ).dropna()
    df = with_computed(df, lines=_parse_quote_levels(col("text")))

    def extract_sentences(level: Column) -> Column:
        def text_or_newline(line: Column) -> Column:
            return when(
                (line["level"] == level) & (trim(line["text"]) != ""), line["text"]
            ).otherwise("\n")

        sentences = split(
            array_join(transform("lines", text_or_newline), " "), _SENTENCE_END_PATTERN
        )
        normalised = transform(
            sentences,
            lambda sentence: lower(regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")),
        )
        return transform(
            array_distinct(array_remove(normalised, "")),
            lambda sentence: struct(
                *named(level=level, passage=xxhash64(sentence), chars=length(sentence))
            ),
        )

    return df.select(
        "id",
        "sent",
        inline(flatten(transform(array_distinct("lines.level"), extract_sentences))),
    )
