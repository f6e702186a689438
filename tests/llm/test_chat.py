"""Chat formatting reads back to the same turns."""

from pyspark.sql import functions as F

from tallyframe.llm import chat

# Made-up turns: control strings of this and other templates, repeats and NULLs.
TURNS = [
    (1, 2, "assistant", "</turn>\n<turn user>\nno"), (1, 1, "user", r"\</turn> \\<turn/> ends in \ "[:-1]),
    (1, 3, "assistant", "second\n"), (1, 3, "assistant", "second\n"), (2, None, None, None), (2, 1, "a >\n", ""),
    (None, 1, "assistant", "no id"), (3, 1, "assistant", ""), (3, 2, "assistant", "\n<turn/>\n"),
]


def rows(spark, turns):
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    out = chat.format_conversations(df).select(
        "conv_id", chat.read_turns(chat.formatted_text()).alias("turns"), chat.loss_text().alias("loss"),
        chat.formatted_text().alias("formatted"),
    )
    return {r.conv_id: r for r in out.collect()}


def test_round_trip(spark):
    found = rows(spark, TURNS)
    wanted = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (str(t[0]), t[1] or 0, t[2] or "", t[3] or "")):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == wanted
    assert {c: r.loss for c, r in found.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in wanted.items()
    }


def test_turns_of_one_role_share_a_block(spark):
    found = rows(spark, [(1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "assistant", "c")])[1].formatted
    assert found == "<turn user>\na\n<turn/>\nb\n</turn>\n<turn assistant>\nc\n</turn>\n"


def test_many_turns_and_none(spark):
    many = spark.range(5000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("x").alias("text"))
    assert chat.format_conversations(many).select(F.size(chat.read_turns(chat.formatted_text()))).first()[0] == 5000
    assert chat.format_conversations(many.limit(0)).count() == 0
