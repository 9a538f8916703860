"""How many tokens a unigram tokenizer makes of each text, without tokenizing it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tarmac.llm.words import blocks

UNKNOWN = -40.0  # the score of a character that no piece covers, well below any piece
MOST_WORDS = 800_000  # counts kept at a time


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log-probabilities by Zipf's law.

    The file ranks its pieces by how early they were merged; the piece of rank r
    is taken to occur 1/r times as often as the first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


def count_tokens(words: Iterable[str], pieces: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Each distinct word with the number of pieces in its likeliest segmentation.

    Sorted words are the depth-first walk of their trie.  For each node on the
    path to the current word, the best score of the prefix that ends there and
    its number of pieces are held; the next word takes them over as far as both
    agree.  Of equal scores, the segmentation with the longest last piece counts.
    """
    longest = max(map(len, pieces), default=1)
    before, score, count = "", [0.0], [0]
    for word in sorted(set(words)):
        shared = 0
        while shared < len(before) and shared < len(word) and before[shared] == word[shared]:
            shared += 1
        del score[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, n = score[end - 1] + UNKNOWN, count[end - 1] + 1
            for begin in range(max(0, end - longest), end):
                piece = pieces.get(word[begin:end])
                if piece is not None and score[begin] + piece > best:
                    best, n = score[begin] + piece, count[begin] + 1
            score.append(best)
            count.append(n)
        yield word, count[-1]
        before = word


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each whole text.

    A text is cut at white space into words, each with the mark ``▁`` before it;
    a word has as many tokens as its likeliest segmentation has pieces, and a
    character that no piece covers is one token.  Null and empty texts have none.
    Rows are handled one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # one vocabulary file, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for block in blocks(batches, "text", 8 << 20):
            if len(known) > MOST_WORDS:
                known.clear()
            texts = [(text or "").split() for text in block["text"].to_pylist()]
            new = {word for words in texts for word in words if word not in known}
            known.update((word[1:], n) for word, n in count_tokens(["▁" + word for word in new], shared.value))
            yield pa.record_batch({
                "doc_id": block["doc_id"], "n_words": pa.array(list(map(len, texts)), pa.int64()),
                "n_tokens": pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64()),
            })

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
