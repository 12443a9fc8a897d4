import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from airgrid.llm import packing
from airgrid.llm.cutting import cut
from airgrid.llm.tokens import encoder, vocabulary_path


@pytest.mark.parametrize("lengths", [[], [5], [600] * 9, [512, 512, 3], [1] * 40, list(range(1, 1024)) * 2])
def test_patterns_use_every_length_once(lengths):
    patterns = cut(Counter(lengths), 1024)
    used = Counter()
    for copies, items in patterns:
        assert copies > 0 and sum(items) <= 1024
        used.update({v: n * copies for v, n in Counter(items).items()})
    assert used == Counter(lengths)


def test_encoder_gives_the_vocabulary_files_ids():
    exact = Tokenizer.from_file(vocabulary_path())
    # Made-up texts with white space and control strings in odd places.
    for text in ["", " ", "a  b", "it's a\n\nb \n c", "x\ty é世界 12,5", " lead", "end ", "one<|endoftext|>two", "a b\r\nc\nd"]:
        ids = np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist()
        assert ids == exact.encode(text, add_special_tokens=False).ids, text


def test_pieces_hold_every_token_once(spark):
    exact = Tokenizer.from_file(vocabulary_path())
    texts = {1: None, 2: "", 3: "word " * 700, 4: "a b c", 5: "a b c", 6: "many words here " * 1000, None: "no id"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(4, "a b c", 1)], "doc_id long, text string, rest int")
    rows = packing.pack(docs, 256).collect()
    places = {}
    for r in rows:
        ids = exact.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        piece = np.array(ids[r.start : r.start + r.length], "<u4")
        assert r.doc_tokens == len(ids) and zlib.crc32(piece.tobytes()) == r.ids_crc32 and len(piece) == r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    assert packing.pack(docs.limit(0)).count() == 0
