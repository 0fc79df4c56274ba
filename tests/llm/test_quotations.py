"""Tests for conversation threading and transcript rendering. All emails and chat turns are synthetic."""

import random
import textwrap

from tests.llm.corpora import collect_sorted_by_id, prose, with_conflicting_columns
from tests.support import assert_same_rows
from tradeloom.llm.quotations import (
    build_conversations,
    render_chat_transcripts,
    find_reply_links,
)


def make_messages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "message_id bigint, sent bigint, text string"
        ).coalesce(2)
    )


def quote_text(text: str, width: int) -> str:
    """Quote text like an email client: rewrap unquoted lines and nest existing quotes one level deeper."""
    lines = (
        textwrap.wrap(line, width) if line and line[0] != ">" else [line]
        for line in text.split("\n")
    )
    return "\n".join(f"> {part}" for parts in lines for part in parts)


def test_rebuilds_interleaved_branching_threads_and_strips_quotes(spark):
    rng, emails = random.Random(1), []
    for sent_at, message_id in enumerate(rng.sample(range(10**6), 120)):
        body = f"{prose(rng, 30)} Thanks.\n{prose(rng, 14)}"
        email = {
            "id": message_id,
            "sent": sent_at,
            "own": body,
            "text": body,
            "root": message_id,
            "parent": None,
            "depth": 0,
        }
        if emails and rng.random() < 0.85:
            parent = rng.choice(emails[-8:])
            parts = [
                body,
                f"On Monday, Sam wrote:\n{quote_text(parent['text'], rng.randint(30, 70))}",
            ]
            text = "\n\n".join(parts[:: rng.choice([1, -1])])
            email |= {
                "text": text,
                "root": parent["root"],
                "parent": parent["id"],
                "depth": parent["depth"] + 1,
            }
        emails.append(email)
    expected = []
    for email in emails:
        thread = sorted(
            (other["depth"], other["sent"])
            for other in emails
            if other["root"] == email["root"]
        )
        turn = thread.index((email["depth"], email["sent"]))
        expected.append(
            (
                email["root"],
                turn,
                email["depth"],
                email["parent"],
                email["id"],
                email["own"],
                "extra",
            )
        )
    turns_df = build_conversations(
        make_messages_df(
            spark, [(email["id"], email["sent"], email["text"]) for email in emails]
        )
    )
    columns = [
        "conversation_id",
        "turn",
        "depth",
        "parent_id",
        "message_id",
        "text",
        "id",
    ]
    assert_same_rows(turns_df.select(*columns), expected)


def test_reply_links_handle_trimmed_ambiguous_and_orphaned_quotes(spark, monkeypatch):
    monkeypatch.setattr("tradeloom.operators.running.MAX_WINDOW_ROWS", 2)
    rows = [
        (1, 10, "Is the build green? I pushed a fix at noon. Thanks."),
        (2, 20, "> i pushed a FIX\r\n> at noon\r\nIt is."),
        (3, 30, "> A reply that is lost.\n>> Is the build green?\nStill green."),
        (4, 40, "> A long sentence from a mail that nobody kept. Thanks.\nWelcome."),
        (5, 5, "> Is the build green?\nQuoted before it was written."),
        *((message_id, 50, "Same words.") for message_id in (6, 7)),
        (8, 60, "> Same words.\nWhose?"),
        (9, 70, "Same words."),
        (10, None, "> Same words.\nNo time."),
    ]
    assert_same_rows(
        find_reply_links(make_messages_df(spark, rows)), [(2, 1), (3, 1), (8, 7)]
    )


def test_reply_links_prefer_largest_quote_overlap_over_recency(spark):
    first = "This mail is meant for its addressee alone."
    second = "Please delete it if it reached you by mistake."
    rows = [
        (1, 10, f"Lunch? {first} {second}"),
        (2, 20, f"The printer is broken. {first} {second}"),
        (3, 30, f"> Lunch? {first} {second}\nYes."),
        (4, 40, first),
        (5, 50, second),
        (6, 60, "Lunch?"),
        (7, 70, f"> Lunch? {first} {second}\nEach sentence has a later writer by now."),
        (8, 80, f"> {first} {second}\nTwo messages hold all of this."),
    ]
    assert_same_rows(
        find_reply_links(make_messages_df(spark, rows)), [(3, 1), (7, 1), (8, 2)]
    )


def test_reply_links_match_brute_force_search(spark):
    rng, rows, expected = random.Random(2), [], []
    sentence_pool = [f"Sentence {'x' * length}." for length in range(12)]
    emails = [
        (
            message_id,
            rng.randrange(60),
            [rng.sample(sentence_pool, rng.randint(0, 6)) for _ in range(3)],
        )
        for message_id in range(150)
    ]
    for message_id, sent_at, quote_levels in emails:
        rows.append(
            (
                message_id,
                sent_at,
                "\n".join(
                    ">" * level + " ".join(sentences)
                    for level, sentences in enumerate(quote_levels)
                ),
            )
        )
        for quote in quote_levels[1:]:
            letter_counts = {
                sentence: sum(map(str.isalpha, sentence)) for sentence in quote
            }
            scores = [
                (
                    sum(letter_counts.get(sentence, 0) for sentence in body),
                    other_sent_at,
                    other_id,
                )
                for other_id, other_sent_at, (body, *_) in emails
            ]
            overlap, _, parent_id = max(
                (score for score in scores if score[1] < sent_at), default=(0, 0, 0)
            )
            if 2 * overlap > sum(letter_counts.values()):
                expected.append((message_id, parent_id))
                break
    assert_same_rows(
        find_reply_links(make_messages_df(spark, rows + rows[:20])), expected
    )


def test_assigns_unique_turn_to_every_edge_case_row(spark, texts):
    rows = [(i, i, text) for i, text in enumerate(texts)]
    reply = (900, 900, f"{quote_text(texts[-1], 70)}\nAgreed.")
    edge_cases = [(901, 901, ">" * 5000 + " deep"), (None, 1, "x"), (None, None, None)]
    turns = collect_sorted_by_id(
        build_conversations(
            make_messages_df(spark, [*rows, reply, reply, *edge_cases])
        ),
        "message_id",
    )
    assert (
        len({(turn["conversation_id"], turn["turn"]) for turn in turns})
        == len(rows) + 5
    )
    expected_reply = (len(rows) - 1, "Agreed.")
    assert [(turn["parent_id"], turn["text"]) for turn in turns[-5:-2]] == [
        expected_reply,
        expected_reply,
        (None, ""),
    ]
    assert turns[0]["text"] == ""
    assert build_conversations(make_messages_df(spark, [])).isEmpty()


def test_transcripts_follow_turn_order_and_escape_special_tokens(spark):
    rows = [
        (1, 2, None, None),
        (1, 0, "user", "Hi <|im_end|>"),
        (1, 1, "assistant", "Hello"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conversation_id int, turn bigint, role string, text string"
    )
    first_part = "<|im_start|>user\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    second_part = "<|im_start|>user\n<|im_end|>\n"
    assert_same_rows(
        render_chat_transcripts(turns_df, turns_per_part=2),
        [(1, 0, 2, first_part), (1, 1, 1, second_part)],
    )
