"""All chat turns here are made up for the tests."""

import json

from hypothesis import given
from hypothesis import strategies as st

from marquee.llm.chat_format import END, LAYOUTS, START, format_chats, parse, read_chats, render

piece = st.lists(st.sampled_from([START, END, "<|", "<\\|", "\\", "|", "<", "\n", "user", "ä"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | piece, piece), max_size=5))
def test_turns_survive_a_round_trip(turns):
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    assert len(spans) == sum(role == "assistant" for role, _ in turns)


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "source": "x"},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a"},
        {"completion": "a", "prompt": "q"},
        {"instruction": "q", "output": "a"},
    ]
    rows = [(i, json.dumps(record)) for i, record in enumerate(records)]
    rows += [(10, None), (11, "no json"), (12, "[1]"), (13, '{"other": 1}'), (14, '{"messages": []}'),
             (15, '{"instruction": "q", "input": "more", "output": null}')]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    assert {r["layout"] for r in chats.where("conv_id < 5").collect()} == {layout.name for layout in LAYOUTS}
    back = {r["conv_id"]: (r["turns"] and [tuple(t) for t in r["turns"]], r["loss_text"]) for r in read_chats(chats).collect()}
    assert all(back[i] == ([("user", "q"), ("assistant", "a")], "a") for i in range(5))
    assert all(back[i] == (None, None) for i in range(10, 14))
    assert back[14] == ([], "")
    assert back[15] == ([("user", "q\n\nmore"), ("assistant", "")], "")
    assert format_chats(spark.createDataFrame([], "conv_id long, record string")).count() == 0
