"""Folding event logs and rendering them reversibly. Conversations are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st

from vitals.llm import chat

PIECES = ["</s>", "[INST]", "[/INST]", "<<SYS>>", "<|im_end|>", "<|im_start|>", "<", "[", "\\", "/s>", "|im_end|>", "\n", "é", " ok "]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=800, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "to<|im_end|>ol", "us\ner", "\\n\\", "<\\|im_end|>"]), TEXTS), max_size=5))
def test_rendering_is_reversible(turns):
    formatted, loss = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in loss] == [t for r, t in turns if r == "assistant"]
    assert formatted.count(chat.START) == formatted.count(chat.END) == len(turns)
    assert "</s>" not in formatted and "[/INST]" not in formatted


def test_events_fold_in_sequence(spark):
    log = [
        (1, 1, 1, "message", "user", "helo"),
        (1, 2, 2, "delta", "assistant", "Hi "),
        (1, 3, 2, "delta", "assistant", None),
        (1, 4, 2, "delta", None, "there"),
        (1, 5, 3, "message", "user", "thanks"),
        (1, 6, 1, "edit", None, "hello"),
        (1, 7, 2, "regenerate", None, None),
        (1, 8, 2, "delta", "assistant", "Good day"),
        (2, 1, 1, "message", None, None),
        (None, 1, 1, "message", "user", "x" * 300_000),
    ]
    rows = spark.createDataFrame(log[::-1], "conv_id long, seq long, message long, event string, role string, text string")
    got = {r.conv_id: chat.parse(r.formatted) for r in chat.chat_samples(rows.withColumn("loss", rows.seq)).collect()}
    assert got == {1: [("user", "hello"), ("assistant", "Good day")], 2: [("", "")], None: [("user", "x" * 300_000)]}
    assert chat.chat_samples(rows.limit(0)).count() == 0


def test_repeated_turns_stay(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "system", "s")], "conv_id long, turn long, role string, text string")
    got = chat.chat_samples(chat.turn_events(turns)).first()
    assert chat.parse(got.formatted) == [("system", "s"), ("user", "a"), ("user", "a")]
