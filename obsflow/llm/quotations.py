"""Rebuilding conversations from messages that quote what they answer, as in mailing lists and forums.

The ``>`` marks at the start of a line give its quote level; level 0 is the message's own text. Quoted
passages are normalised and hashed, and joined to the messages that have them as their own text. The
message that explains most of the shallowest quote is the parent. Chains of replies then become
conversations, in which every turn keeps only its own text.

Everything is done with built-in functions. The latest holder of each passage is looked up along a
range-partitioned order, so a passage that a third of all messages have does not meet all its copies.
Where none of these holders explains the whole quote, all others that could do better are scored too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.documents import null_to_empty, text_digest
from obsflow.llm.expressions import let, indexes_where
from obsflow.llm.ordering import with_exclusive_prefix_max
from obsflow.llm.staging import staged
from obsflow.operators.skew import salted_join

MAX_TURNS = 256

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[> \t]*+"
# The line with which a mail program introduces a quote.
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|schrieb|écrit|escribió)\b[^:]{0,80}:\s*$"
_TURN_FORMAT = "<|%s|>\n%s\n<|end|>"


def link_replies(messages: DataFrame) -> DataFrame:
    """Each ``message_id`` that quotes an earlier one, with its ``parent_id`` and the ``quote_level`` that led there.

    ``messages`` has a ``text`` and an integer ``message_id`` that grows with the time of posting.
    Paragraphs and single lines are matched, whatever their case and white space, so a quote may be
    wrapped anew or cut down to some lines. A passage counts for every earlier message that has it.
    If the parent is missing, a deeper level leads to the nearest ancestor. Between messages that
    explain equally much, the later one wins. Rows that share an id count as one message, and rows
    without an id are not linked.
    """
    known = messages.where(F.col("message_id").isNotNull())
    passages = staged(
        known.select(
            "message_id", F.inline(let(_parse_lines("text"), _extract_passages))
        )
    )
    own = passages.where("level = 0").select(
        F.col("message_id").alias("parent_id"), "hash"
    )
    message = Window.partitionBy("message_id")
    found = _with_latest_source_message(passages).withColumn(
        "quote_level", F.min("level").over(message)
    )
    quoted = staged(
        found.where("level = quote_level").withColumn(
            "explainable", F.sum("length").over(message)
        )
    )

    links = staged(
        _select_best_parents(
            quoted.selectExpr("message_id", "latest AS parent_id"), quoted, own
        )
    )
    # A latest holder that explains all is final: any other message that does so has its passage, and is older.
    final = F.col("best.explained") == F.col("explainable")
    if not (unsure := links.where(~final)).isEmpty():
        rivals = _find_additional_candidates(
            quoted.join(unsure.select("message_id", "best"), "message_id"), own
        )
        candidates = unsure.select("message_id", "best.parent_id").union(rivals)
        links = links.where(final).union(_select_best_parents(candidates, quoted, own))
    return links.select("message_id", "best.parent_id", "quote_level")


def build_conversations(messages: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Turn ``message_id, role, text`` into ``conversation_id, part, answers, turns, chat``.

    Every message is in exactly one conversation. The first reply to a message continues its
    conversation; any other reply opens one, whose ``answers`` is the parent's id. A conversation has
    the id of its first message, and is cut into parts of ``max_turns``. ``turns`` lists
    ``message_id, role, text`` in reply order, without quotes and their attribution lines, and
    ``chat`` is the same as one text with role markers.

    A null text counts as empty and a null role as ``unknown``. Texts of any length are read whole. Of
    rows that share an id, the greatest by text and role is shown. A row without an id is a
    conversation of its own, with a null id. No rows give no rows, and other columns are ignored.
    """
    links = staged(link_replies(messages))
    turn = F.struct(
        strip_quoted_text("text").alias("text"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
    )
    turns = messages.select("message_id", turn.alias("turn"))
    known = (
        turns.where("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(F.max("turn").alias("turn"))
    )
    placed = known.join(_resolve_chain_positions(links), "message_id", "left").join(
        links, "message_id", "left"
    )

    shown = F.struct("message_id", "turn.role", "turn.text")
    # Ids grow along a chain, because a message can only quote an earlier one.
    conversations = placed.groupBy(
        F.coalesce("head", "message_id").alias("conversation_id"),
        F.floor(F.zeroifnull("depth") / max_turns).alias("part"),
    ).agg(
        F.min_by("parent_id", "message_id").alias("answers"),
        F.sort_array(F.collect_list(shown)).alias("turns"),
    )
    loose = turns.where("message_id IS NULL").select(
        F.lit(0).alias("part"), F.array(shown).alias("turns")
    )
    chat = F.transform(
        "turns", lambda one: F.format_string(_TURN_FORMAT, one["role"], one["text"])
    )
    return conversations.unionByName(loose, allowMissingColumns=True).withColumn(
        "chat", F.array_join(chat, "\n")
    )


def strip_quoted_text(text: Column | str) -> Column:
    """A message without its quotes, their attribution lines, and the blank lines at its ends."""
    own = F.filter(
        _parse_lines(text), lambda line: (line["level"] == 0) & line["body"].isNotNull()
    )
    return F.btrim(F.array_join(own["body"], "\n"), F.lit("\n"))


def _parse_lines(text: Column | str) -> Column:
    """Each line's quote ``level`` and its ``body``, which is null for an attribution line."""

    def parsed(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def without_attributions(lines: Column) -> Column:
        def checked(line: Column, index: Column) -> Column:
            following = F.get(
                lines,
                index + F.when(F.get(lines, index + 1)["body"] == "", 2).otherwise(1),
            )
            introduces = (following["level"] > line["level"]) & line["body"].rlike(
                _ATTRIBUTION_PATTERN
            )
            return line.withField(
                "body", F.when(introduces, None).otherwise(line["body"])
            )

        return F.transform(lines, checked)

    return let(
        F.transform(F.split(null_to_empty(text), r"\r?\n"), parsed),
        without_attributions,
    )


def _extract_passages(lines: Column) -> Column:
    """The lines of a message, and its paragraphs of several lines, as ``level, hash, length``."""

    def normalised(line: Column) -> Column:
        body = F.trim(F.regexp_replace(F.lower(line["body"]), r"[\s\p{Z}]+", " "))
        return F.when(body != "", line.withField("body", body))

    def with_paragraphs(filled: Column) -> Column:
        def breaks(step: int) -> Column:
            def differs(line: Column, index: Column) -> Column:
                return line.isNotNull() & ~F.get(filled, index + step)[
                    "level"
                ].eqNullSafe(line["level"])

            return indexes_where(filled, differs)

        def paragraph(first: Column, last: Column) -> Column:
            bodies = F.transform(
                F.sequence(first, last), lambda index: filled[index]["body"]
            )
            return F.when(
                last > first, filled[first].withField("body", F.array_join(bodies, " "))
            )

        return F.array_compact(
            F.concat(filled, F.zip_with(breaks(-1), breaks(1), paragraph))
        )

    def hashed(passage: Column) -> Column:
        body = passage["body"]
        return F.struct(
            passage["level"].alias("level"),
            text_digest(body).alias("hash"),
            F.length(body).alias("length"),
        )

    return F.transform(let(F.transform(lines, normalised), with_paragraphs), hashed)


def _with_latest_source_message(passages: DataFrame) -> DataFrame:
    """The quoted rows whose ``hash`` an earlier message has at level 0, with the ``latest`` such message."""
    own = F.when(F.col("level") == 0, F.struct("hash", "message_id"))
    traced = with_exclusive_prefix_max(
        passages, ["hash", "message_id", F.desc("level")], own, "original"
    )
    found = traced.where(
        (F.col("level") > 0) & (F.col("original.hash") == F.col("hash"))
    )
    return found.select(*passages.columns, F.col("original.message_id").alias("latest"))


def _select_best_parents(
    candidates: DataFrame, quoted: DataFrame, own: DataFrame
) -> DataFrame:
    """Score each ``message_id, parent_id`` on all the quoted passages, and keep each message's ``best``."""
    held = (
        candidates.distinct()
        .join(quoted, "message_id")
        .join(own, ["parent_id", "hash"], "left_semi")
    )
    quote = ["message_id", "quote_level", "explainable"]
    scores = held.groupBy(*quote, "parent_id").agg(F.sum("length").alias("explained"))
    return scores.groupBy(*quote).agg(
        F.max(F.struct("explained", "parent_id")).alias("best")
    )


def _find_additional_candidates(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """As ``message_id, parent_id``, the messages that could beat the ``best`` of a quote's latest holders.

    A passage's only holder has been scored already. The shared passages are followed from the rarest
    on, for as long as the rest of them could still win. Messages that have the same shared passages
    are one kind, which a quote meets once, and whose latest earlier member stands for it.
    """
    held = staged(own.join(quoted.select("hash").distinct(), "hash").distinct())
    shared = staged(held.groupBy("hash").count().where("count > 1"))
    rest = Window.partitionBy("message_id").orderBy(F.desc("count"), "hash")
    at_best = F.struct(
        F.sum("length").over(rest).alias("explained"),
        F.min("latest").over(rest).alias("parent_id"),
    )
    hopeful = (
        quoted.join(shared, "hash")
        .withColumn("at_best", at_best)
        .where("at_best > best")
    )

    holders = (
        held.join(shared, "hash")
        .groupBy("parent_id")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    )
    holders = staged(
        holders.withColumn(
            "kind", text_digest(F.array_join(F.transform("hashes", F.hex), ""))
        )
    )
    kinds = staged(
        holders.dropDuplicates(["kind"]).select(
            "kind", F.explode("hashes").alias("hash")
        )
    )
    met = salted_join(hopeful.select("message_id", "hash").distinct(), kinds, ["hash"])
    wanted = met.selectExpr("message_id", "1 AS level", "kind AS hash").distinct()
    members = holders.selectExpr(
        "parent_id AS message_id", "0 AS level", "kind AS hash"
    )
    return _with_latest_source_message(staged(wanted.union(members))).selectExpr(
        "message_id", "latest AS parent_id"
    )


def _resolve_chain_positions(links: DataFrame) -> DataFrame:
    """For each first reply, the ``head`` of its chain and its ``depth`` below it, by pointer doubling.

    ``head`` starts as the parent and leaps twice as far in every pass. A leap that falls short has
    reached the chain's start. No two open leaps end at the same message, so no join key is hot.
    """
    first_replies = links.groupBy(F.col("parent_id").alias("head")).agg(
        F.min("message_id").alias("message_id")
    )
    leaping = staged(first_replies.selectExpr("message_id", "head", "1L AS depth"))
    settled = []
    reach = 1
    while not leaping.isEmpty():
        further = reduce(DataFrame.union, settled, leaping).toDF(
            "head", "next_head", "next_depth"
        )
        leapt = leaping.join(further, "head", "left").select(
            "message_id",
            F.coalesce("next_head", "head").alias("head"),
            (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
        )
        leapt, reach = staged(leapt), 2 * reach
        settled.append(leapt.where(F.col("depth") < reach))
        leaping = leapt.where(F.col("depth") == reach)
    return reduce(DataFrame.union, settled, leaping)
