"""Chats folded from events. All turns are made up for the tests."""

from hypothesis import given
from hypothesis import strategies as st

from routemeter.llm.chats import chat_digests, format_chats, read_back, render, unescape

SCHEMA = "conv_id long, seq long, kind string, turn long, role string, text string, score int"
pieces = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<", "\\", "[", "s>", "/", "\n", "\\n", "n", "<|im_end|>", "<<SYS>>", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), pieces), pieces), max_size=5))
def test_rendered_text_reads_back(messages):
    rendered, learned = render(messages)
    assert read_back(rendered) == messages
    assert rendered.count("</s>") == len(messages) and "[/INST]" not in rendered
    assert [unescape(rendered[a:b]) for a, b in learned] == [t for r, t in messages if r == "assistant"]


def test_events_fold_into_messages(spark):
    events = [
        (1, 0, "open", 0, "user", None), (1, 1, "delta", 0, None, "helo"), (1, 2, "edit", 0, None, "hello"),
        (1, 3, "open", 1, "assistant", None), (1, 4, "delta", 1, None, "bad"), (1, 5, "regenerate", 1, None, None),
        (1, 6, "delta", 1, None, "hi "), (1, 7, "delta", 1, None, "there"), (1, 8, "unknown", 1, None, "?"),
        (2, 0, "delta", 5, None, "never opened"), (None, 0, "open", 0, None, None), (3, 0, None, None, None, None),
    ]
    rows = spark.createDataFrame([(*e, 0) for e in events], SCHEMA).repartition(5)
    found = {r.conv_id: read_back(r.rendered) for r in format_chats(rows).collect()}
    assert found == {1: [("user", "hello"), ("assistant", "hi there")], 2: [("", "never opened")], None: [("", "")], 3: []}
    digests = {r.conv_id: r for r in chat_digests(format_chats(rows)).collect()}
    assert digests[1].n_turns == 2 and digests[1].loss_chars == 8 and digests[3].n_turns == 0


def test_empty_log(spark):
    assert chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
