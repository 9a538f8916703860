"""Token alignment against the tokenizers' own libraries and a comparison of all ranges."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tarmac.llm.alignment import alignment, piece_bytes
from tarmac.llm.queries import vocabulary

TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat  on\n\n the mat.\t", "naïve café 東京 🙂🙂", "a▁b", "<|endoftext|> <s> <0x41>", "\x00\x1f", "aaaa aaaaaaa aaa",
         "internationalisation " * 3000, "The cat sat on the mat."]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    model = open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read()
    second, bytes_a, bytes_b = sentencepiece.SentencePieceProcessor(model_proto=model), vocabulary().tokens, piece_bytes(model)
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or b"".join(bytes_b[i] for i in b) != (" " + text).encode():
            a = b = []
        ranges_a, ranges_b = ranges([bytes_a[i] for i in a]), ranges([bytes_b[i] for i in b])
        links, start = [], 0
        for i, (x, y) in enumerate(ranges_a):
            while start < len(b) and ranges_b[start][1] <= x:
                start += 1
            j = start
            while j < len(b) and ranges_b[j][0] < y:
                links.append((a[i], b[j]))
                j += 1
        cuts = sorted({y for _, y in ranges_a} & {y for _, y in ranges_b})
        groups = [(",".join(str(i) for i, (x, y) in zip(a, ranges_a) if s <= x < e), ",".join(str(i) for i, (x, y) in zip(b, ranges_b) if s <= x < e))
                  for s, e in zip([0, *cuts], cuts)] if len(a) < 1000 else None
        found.append((a, b, links, len(cuts), groups))
    counts = Counter(pair for _, _, links, _, _ in found for pair in set(links))
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return [(len(a), len(b), n, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
             None if groups is None else sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "") for a, b, links, n, groups in found]


@pytest.mark.parametrize("held", [2_000_000, 40, 0])
def test_equals_brute_force(spark, tmp_path, held):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choices("ab cdeé ▁1.,\n日", k=draw.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    found = sorted(map(tuple, alignment(docs, vocabulary(), model, str(tmp_path / "a"), most_held=held).collect()))
    assert [r[0] for r in found] == list(range(len(texts)))
    for text, row, want in zip(texts, found, brute_force(texts)):
        assert row[1:7] == want[:6], text
        assert want[6] is None or row[7] == want[6], text


def test_odd_ids_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (7, None)], "doc_id long, text string")
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    found = alignment(docs, vocabulary(), model, str(tmp_path / "a")).collect()
    assert sorted((r.n_a, r.count_sum) for r in found) == [(0, 0), (2, 6), (2, 6), (2, 6)]
    assert alignment(docs.limit(0), vocabulary(), model, str(tmp_path / "b")).collect() == []
