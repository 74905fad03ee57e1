import os
from collections import defaultdict

import numpy as np
from tests.llm.brute import documents
from tokenizers import Tokenizer

from rateseries.llm.packing import pack


def test_sequences_hold_every_token_once(spark):
    rows = [*documents(), (500, "a<|endoftext|>b"), (501, "x" * 3000), (502, "don't  stop\u3000 ½ 3rd")]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, start long").repartition(3)
    pieces = pack(docs, sequence_tokens=256, open_windows=4).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for _, text in rows)
    # rows that repeat a document are told apart by where their pieces lie
    by_document, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_document[p.doc_id].append((p.start, p.doc_tokens, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    whole = []
    for doc_id, parts in by_document.items():
        copies = sum(row[0] == doc_id for row in rows)
        parts.sort()
        if copies == 1:
            assert [start for start, *_ in parts] == np.cumsum([0, *[len(ids) for *_, ids in parts[:-1]]]).tolist()
            whole.append([i for *_, ids in parts for i in ids])
            assert {n for _, n, _ in parts} == {len(whole[-1])}
    once = [w for w in want if w in whole]
    assert sorted(whole) == once
    assert sum(p.length for p in pieces) == sum(map(len, want))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist()
        total = sum(n for _, n in parts)
        assert total == 256 or (total < 256 and total.bit_count() == 1)


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
