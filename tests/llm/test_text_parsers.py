"""The parsers that run inside Spark tasks, against plain brute-force versions on random odd texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from feedpulse.llm import language_crf, personal_data, piece_counts, shingles, token_ids

# Made-up fragments that meet every rule of the parsers.
FRAGMENTS = [" ", " ", "\n", "\t", "a", "The", "'s", "1", "25", "300", "@", "@", ".", ".", "-", "+", "(", "é", "日本", "\u0085",
             "​", "ing", "▁", "😀", "://", "x_", "%", "4111 1111 1111 1111", "1.2.3.4", "٣", "token=", "\x1c"]


def _texts(count: int, seed: int) -> list[str]:
    source = random.Random(seed)
    return ["", " ", *("".join(source.choices(FRAGMENTS, k=source.randint(1, 25))) for _ in range(count))]


def test_token_ids_equal_the_library():
    path = token_ids.default_tokenizer_file()
    library, encoder = Tokenizer.from_file(path), token_ids.TokenEncoder(path)
    for text in [*_texts(8000, 1), "x<|endoftext|> y", " >", "> >"]:
        wanted = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder(text) == wanted, text
    assert encoder(None) == b""


def test_piece_counts_equal_the_library():
    vocabulary = piece_counts.unigram_vocabulary(piece_counts.default_pieces_file())
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = piece_counts.PieceCounter(vocabulary)
    for text in _texts(8000, 2):
        assert counter.pieces(text) == len(library.encode(text, add_special_tokens=False).ids), text
    assert counter.pieces(None) == 0


def _plain_base_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((kind, match.start(), match.end()))
    return found


def test_personal_data_equals_plain_patterns():
    find = personal_data.Finder()
    for text in _texts(20000, 3):
        assert [s for s in find(text) if s[0] in personal_data.BASE_KINDS] == _plain_base_spans(text), text
    assert find(None) == []
    assert find("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


def test_masking_replaces_accounts_and_logins():
    find = personal_data.Finder()
    # Made-up credentials.
    for text, masked in [("write a.b@mail.example or +1 (555) 010-9999.", "write [EMAIL] or [PHONE]."),
                         ("password=12ab34cd end", "password=[ACCOUNT] end"),
                         ("see ftp://joe:pw@host.example/x", "see [LOGIN]/x"), ("nothing here", "nothing here")]:
        assert personal_data.mask(text, find(text)) == masked


def test_cards_and_phones_beside_other_numbers_are_masked():
    find = personal_data.Finder()
    # Made-up numbers; the second card has a wrong check digit.
    card, wrong, phone = "4111111111111111", "4111111111111112", "+1 (555) 010-9999"
    spaced = "4111 1111 1111 1111"
    for text, masked in [(f"a {card} {wrong} b", f"a [CARD] {wrong} b"), (f"{wrong} {card}", f"{wrong} [CARD]"),
                         (f"{card} {card}", "[CARD] [CARD]"), (f"no 12 {spaced} b", "no 12 [CARD] b"),
                         (f"{spaced} 07", "[CARD] 07"), (f"{phone} 10.20.30.40 b", "[PHONE] [IP] b"),
                         (f"{phone} {card}", "[PHONE] [CARD]"), (f"{phone} {wrong}", f"[PHONE] {wrong}"),
                         (f"a {wrong} b", f"a {wrong} b")]:
        assert personal_data.mask(text, find(text)) == masked
        assert [s for s in find(text) if s[0] in personal_data.BASE_KINDS] == _plain_base_spans(text)


def test_shingles_are_sets_of_word_runs():
    cut = shingles.Shingler(4)
    assert len(cut(None)) == len(cut(b" \t\n")) == 0
    assert len(cut(b"one two")) == 1
    assert (cut(b"One  TWO") == cut(b"one two")).all()
    assert len(cut(b"a b c d a b c d")) == 4
    assert not np.array_equal(cut("É b c d".encode()), cut("é b c d".encode()))


def test_text_without_spaces_is_read_to_its_end():
    # Made-up languages of three letters each.
    source = random.Random(9)
    samples = [(name, " ".join("".join(source.choices(letters, k=6)) for _ in range(40)))
               for name, letters in (("one", "abc"), ("two", "xyz")) for _ in range(20)]
    labeller = language_crf.Labeller(language_crf.fit(samples, rounds=40))
    start, rest = "".join(source.choices("abc", k=40)), "".join(source.choices("xyz", k=400))
    assert labeller.languages([start, start + rest])[0] == ["one", "two"]


@pytest.mark.parametrize("text", ["token_" * 300_000, "tokenno_" * 250_000, "token: " + "token_" * 300_000 + "1",
                                  "+1 234 567 890 123 456 1.2.3.4 " * 30_000])
def test_personal_data_of_long_texts_takes_time_in_proportion(text):
    """Made-up texts in which every cue or number could start another search through the rest."""
    begun = time.process_time()
    personal_data.Finder()(text)
    assert time.process_time() - begun < 60
