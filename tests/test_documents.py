"""The clean-up over a general multilingual corpus keeps its laws."""

from __future__ import annotations

import os

from lading import entrypoints
from lading.sources.files import read_table


def test_normalize_documents(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r["doc_id"]: (r["normalized"], r["n_lines"]) for r in
           entrypoints.normalize_documents(spark, d).collect()}
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, d, "documents").collect()}
    assert set(got) == set(texts)
    for doc_id, (norm, n_lines) in got.items():
        assert norm.split() == (texts[doc_id] or '').replace('**', '').split() or '*' in texts[doc_id]
        assert n_lines == (0 if norm == "" else norm.count("\n") + 1)
        assert not any(c in norm for c in ("\r", "\t", "\u00a0", "\n\n"))
        assert norm == norm.strip()
