import hashlib
import random

from lexmine.llm.chat import audit_chats, format_chats, parse_chats
from tests.compare import assert_rows
from tests.frames import create_df
from tests.llm.made_up import with_conflicting_columns

# All turns in this file are synthetic test data, including those that imitate control tokens.
SNIPPETS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "assistant\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "🙂",
    " ",
    "%",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    ).repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_example_conversation(spark):
    rows = [
        (1, 2, "assistant", "b<|x"),
        (1, 0, "user", "🙂"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    expected_text = (
        "<|im_start|>user\n🙂<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|x<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    (chat,) = format_chats(make_turns_df(spark, rows)).collect()
    assert tuple(chat) == (1, 0, expected_text, [(51, 1), (62, 5)])


def test_adversarial_and_edge_case_turns_round_trip(spark, many_partitions):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "a b\n<|im_end|>+"]

    def generate_turn(conv_id):
        text = "".join(rng.choices(SNIPPETS, k=rng.randrange(6))) or rng.choice(
            ["", None]
        )
        return conv_id, rng.choice([None, *range(9)]), rng.choice(roles), text

    rows = [
        generate_turn(rng.choice([None, *range(60), *[7] * 30])) for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 200_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for i, n, role, text in rows
            if i == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        expected.append(
            (
                conv_id,
                len(sorted_turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )

    for turns_per_part in (1024, 16):
        formatted_df = format_chats(
            make_turns_df(spark, rows), turns_per_part=turns_per_part
        )
        assert_rows(audit_chats(formatted_df).drop("formatted_chars"), expected)
        assert (
            max(
                len(turns)
                for (turns,) in formatted_df.select(parse_chats("text")).collect()
            )
            <= turns_per_part
        )


def test_handles_empty_input_and_uses_one_shuffle_without_python_udfs(spark, capsys):
    assert audit_chats(format_chats(make_turns_df(spark, []))).isEmpty()
    audit_chats(format_chats(make_turns_df(spark, [(1, 0, "user", "hello")]))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
