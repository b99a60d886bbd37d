"""Work on texts gets them in small slices, whatever the size of a record batch."""

import numpy as np

from charloom.llm.texts import map_texts


def test_work_gets_half_a_megabyte_of_text_at_once(spark):
    rows = [(i, "word " * 200) for i in range(3000)] + [(3000, "long " * 200_000), (3001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    def work(texts):
        sizes = [len(t or "") for t in texts.to_pylist()]
        return [np.array(sizes), np.full(len(sizes), sum(sizes))]

    found = {r["doc_id"]: (r["size"], r["total"]) for r in map_texts(docs, "size long, total long", work, ["doc_id"]).collect()}
    assert {i: size for i, (size, _) in found.items()} == {i: len(t or "") for i, t in rows}
    assert max(total for i, (_, total) in found.items() if i < 3000) <= 1 << 19
    assert found[3000][1] <= 1_000_000
