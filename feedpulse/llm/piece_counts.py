"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character of a
word, and dynamic programming keeps the best score and its number of pieces.  Ties go to the path
found first, which is the one with the longest last piece, as in the tokenizers library.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.columnar import slices

#: Stands for a space at the start of a word.
SPACE = "▁"
#: How far the score of an unknown character lies below the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0
_REMEMBERED, _LONGEST = 1_000_000, 64


def default_pieces_file() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def unigram_vocabulary(pieces_file: str) -> list[tuple[str, float]]:
    """``(piece, log probability)`` of a sentencepiece file whose pieces are listed by frequency.

    Such a file stores ranks, not probabilities, so the n-th most frequent piece gets the
    probability that Zipf's law gives it.  Control and byte pieces get the lowest.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    size = model.get_piece_size()
    total = math.log(sum(1 / n for n in range(1, size + 1)))
    plain = [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) for i in range(size)]
    return [(model.id_to_piece(i), -math.log(i + 1 if plain[i] else size) - total) for i in range(size)]


class PieceCounter(dict):
    """Word (what stands between spaces) -> number of pieces, remembered for words seen lately.

    Characters that no piece covers count one for each of their bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        text = SPACE + word
        size = len(text)
        score, count = [0.0] + [-math.inf] * size, [0] * (size + 1)
        unknown, done = self._unknown, 0
        single = False
        for last, (length, gain) in self._pieces.iter(text):
            end = last + 1
            while done < end - 1:  # positions where nothing or nothing more ends
                done += 1
                if not single and score[done - 1] + unknown > score[done]:
                    score[done] = score[done - 1] + unknown
                    count[done] = count[done - 1] + len(text[done - 1].encode())
                single = False
            total = score[end - length] + gain
            if total > score[end]:
                score[end], count[end] = total, count[end - length] + 1
            single = single or length == 1
        while done < size:
            done += 1
            if not single and score[done - 1] + unknown > score[done]:
                score[done] = score[done - 1] + unknown
                count[done] = count[done - 1] + len(text[done - 1].encode())
            single = False
        if len(word) <= _LONGEST:
            self[word] = count[size]
        return count[size]

    def pieces(self, text: str | None) -> int:
        """Pieces of a whole text; a text that does not begin with a space is read as if it did."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _shared_counter(pieces_file: str) -> PieceCounter:
    """The counter of this Python worker, kept between tasks with the words it knows."""
    return PieceCounter(unigram_vocabulary(pieces_file))


def count_pieces(docs: DataFrame, pieces_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_pieces`` of every document, over its whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows stay.  A null or
    empty text has 0 pieces.  An empty table gives an empty result.
    """
    path = pieces_file or default_pieces_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(path)
        for batch in slices(batches, "text"):
            counts = [counter.pieces(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_pieces long")
