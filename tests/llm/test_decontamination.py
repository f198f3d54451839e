import random

import pyarrow as pa
import pytest

from cardpulse.llm.decontamination import ItemIndex, mark_contamination
from tests.llm.documents import odd_documents, prose


def test_items_are_found_in_spite_of_edits(spark):
    items = {i: prose(500 + i, n) for i, n in enumerate([6, 12, 20, 40, 60] * 4)}
    rows = [*items.items(), (3, items[3]), (98, None), (None, "no id"), (99, "too short")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    texts = []
    for i, text in items.items():
        words = text.upper().split()
        if len(words) > 12:
            words[len(words) // 3] = "changed,"
            del words[-3]
        texts.append(f"{prose(i, 50)}. {' '.join(words)}! {prose(900 + i, 11)}")
    texts += [None, "", prose(77, 20_000), items[19]]
    marked = mark_contamination(odd_documents(spark, texts), benchmark, block=8)
    found = {r.doc_id: {m.item_id: m.similarity for m in r.benchmark_items} for r in marked.collect()}
    assert all(set(found[i]) == {i} and found[i][i] >= 0.8 for i in items)
    assert found[20] == found[21] == found[22] == {} and found[23] == {19: 1.0}
    clean = mark_contamination(odd_documents(spark, texts), benchmark.limit(0))
    assert clean.filter("size(benchmark_items) > 0").count() == 0


@pytest.mark.parametrize("size, edits", [(5, 1), (15, 3), (16, 3), (20, 4), (32, 6), (60, 12)])
def test_passages_with_all_allowed_edits_are_found_at_every_offset(size, edits):
    items = [prose(2000 + i, size) for i in range(40)]
    index = ItemIndex.build(list(range(40)), items, 0.8)
    rng = random.Random(size)
    for offset in range(17):
        texts = []
        for i, item in enumerate(items):
            words = item.split()
            for n, at in enumerate(sorted(rng.sample(range(size), edits), reverse=True)):
                words[at:at + 1] = [["changed"], [], [words[at], "added"]][(n + i) % 3]
            texts.append(" ".join([prose(i, offset), *words, prose(99 + i, 20)]))
        found = index.matches(pa.array(texts))
        assert [[m["item_id"] for m in row] for row in found] == [[i] for i in range(40)]
        assert all(row[0]["similarity"] >= 1 - edits / size - 1e-9 for row in found)


def test_short_items_and_scripts_without_spaces():
    items = ["Which year?", "42", "!?", "春眠不觉晓，处处闻啼鸟。夜来风雨声，花落知多少。", "吾輩は猫である。名前はまだ無い。", "สวัสดีครับ", "“Ça va” bien"]
    index = ItemIndex.build(list(range(7)), items, 0.8)
    texts = [
        "He asked: which YEAR was it?", "which long year", "it is 42.", "it is 421", None, "",
        "诗云：春眠不觉晓 处处闻鸟啼 夜来风雨声 花落知多少!", "昔、吾輩は犬である。名前はまだ無い。と言った", "เขาพูดว่าสวัสดีครับแล้ว", "Elle dit: Ça va bien.",
    ]
    found = [[m["item_id"] for m in row] for row in index.matches(pa.array(texts))]
    assert found == [[0], [], [1], [], [], [], [3], [4], [5], [6]]
