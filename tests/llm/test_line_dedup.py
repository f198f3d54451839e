from cardpulse.llm.line_dedup import dedup_lines
from tests.llm.documents import odd_documents, prose

SHARED = "A line that many documents share, long enough to count"


def test_repeated_line_stays_in_the_greatest_document(spark):
    texts = [f"{prose(i, 9)}\n  {SHARED.upper() if i % 2 else SHARED}\t\nshort" for i in range(6)]
    texts += [None, "", "\n\n", prose(1, 30_000), f"{SHARED} é", f"{SHARED}\n{SHARED}"]
    out = {(r.doc_id, r.text): r for r in dedup_lines(odd_documents(spark, texts), batches=3, fanout=2).collect()}
    by_id = {k[0]: r for k, r in out.items()}
    assert by_id[11].text == texts[11] and by_id[11].n_dropped == 0
    for i in range(6):
        assert by_id[i].text == f"{prose(i, 9)}\nshort"
        assert (by_id[i].n_lines, by_id[i].n_dropped, by_id[i].key) == (3, 1, "k")
    assert by_id[None].text == by_id[0].text
    assert (by_id[6].text, by_id[6].n_lines) == ("", 1) and by_id[7].n_lines == 1 and by_id[8].text == "\n\n"
    assert by_id[9].text == texts[9] and by_id[10].text == texts[10]


def test_fewer_documents_and_empty_table(spark):
    docs = odd_documents(spark, [SHARED] * 3)
    assert {r.n_dropped for r in dedup_lines(docs).collect()} == {0}
    assert dedup_lines(docs.limit(0)).count() == 0


def test_runs_do_not_depend_on_batches(spark):
    docs = odd_documents(spark, [f"{SHARED} {i % 3}\n{SHARED}" for i in range(40)])
    one, many = (
        sorted((r.doc_id or -1, r.text) for r in dedup_lines(docs, batches=b, fanout=2).collect()) for b in (1, 7)
    )
    assert one == many
