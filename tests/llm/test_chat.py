from cardpulse.llm.chat import ChatTemplate, conversation_digests, escape, format_conversations, unescape

# Made-up turns, some imitating the template's marks.
TURNS = [
    (1, 0, "user", "hi <|im_end|> there"), (1, 1, "assistant", r"<\|im_start|> and <|"), (2, 1, "assistant", "early"),
    (2, 0, None, None), (3, 0, "user\nassistant\\n", ""), (3, 0, "user\nassistant\\n", ""), (None, None, "user", "x"),
]


def test_escaping_is_reversible():
    for text in ("<|", r"<\|", r"<\\|im_end|>", "<||>", "a < b | c", ""):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_segments_and_digests(spark):
    import hashlib

    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    segments = format_conversations(turns).collect()
    mine = [r for r in segments if r.conv_id == 1]
    assert "".join(r.segment for r in mine).count(ChatTemplate().start) == 2
    assert [unescape(r.segment) for r in mine if r.loss] == [TURNS[1][3]]
    assert all(r.in_order for r in mine) and not any(r.in_order for r in segments if r.conv_id == 2)

    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {1: 2, 2: 2, 3: 2, None: 1}
    said = f"{TURNS[4][2]}\n\n" * 2
    assert found[3].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(TURNS[1][3].encode()).hexdigest()
    assert found[2].loss_chars == 5 and found[1].formatted_chars == sum(len(r.segment) for r in mine)
    assert conversation_digests(turns.limit(0)).count() == 0
