import random
from itertools import groupby

from pyspark.sql import functions as F

from topiclens.llm import chat

# Turns made up for the tests; several consist of control strings.
PARTS = ["hello", "</s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_sep|>", "<|im_next|>", "<\\|im_end|>", "<\\\\/s>",
         "\\", "<", "|>", "\n", " ", "é", "𝄞", "$1", "<|", "[", "<<SYS>>", ""]
TURNS = "conv_id long, turn int, role string, text string, turns string, begins int"


def rows():
    pick = random.Random(5)
    made = []
    for conv in range(40):
        for turn in range(pick.randint(1, 9)):
            text = "".join(pick.choices(PARTS, k=pick.randint(0, 8)))
            made.append((conv, turn, pick.choice(["user", "assistant", "system", "a\n<|im_sep|>"]), text, "x", 1))
    return [*made, made[0], (50, None, "user", "last", "x", 1), (50, 3, None, None, "x", 1), (51, 0, "assistant", "a" * 200_000, "x", 1)]


def test_turns_and_learned_texts_come_back(spark):
    formatted = chat.format_conversations(spark.createDataFrame(rows(), TURNS))
    found = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                             chat.learned_text(F.col("formatted"), F.col("learned")).alias("loss"), "learned").collect()
    by_conv = {}
    for conv, turn, role, text, *_ in rows():
        by_conv.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    assert len(found) == len(by_conv)
    for row in found:
        turns = [(role, text) for *_, role, text in sorted(by_conv[row.conv_id])]
        assert [tuple(t) for t in row.turns] == turns
        assert row.loss == "".join(text for role, text in turns if role == "assistant")
        assert len(row.learned) == sum(role == "assistant" for role, _ in turns)
        assert row.formatted.count(chat.START) == len(list(groupby(turns, key=lambda t: t[0])))
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_no_turns(spark):
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0
