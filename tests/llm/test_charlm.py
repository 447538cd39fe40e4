"""Words and their letter sequences against plain counting. All texts are made up for these tests."""

from collections import Counter

import numpy as np

from squadstats.llm.charlm import CharacterModels, WordScores, letter_words, word_ngrams


def test_words_are_split_at_ascii_that_is_no_letter():
    # All characters of one or two bytes, some longer ones, other blanks and half of a surrogate pair.
    characters = [chr(code) for code in range(0x800)] + list("ẞ中 　​😀\ud800")
    text = "".join(f"aB{c}Cd{c}{c}" for c in characters)
    plain = "".join(c if ord(c) > 127 or c.isalpha() else " " for c in text.lower())
    assert letter_words(text) == plain.split()
    assert letter_words(None) == letter_words("") == letter_words(" 12 !?\n") == []


def test_every_letter_ends_one_ngram():
    words = ["abab", "b", "żab", "abab"]
    grams, which, word = word_ngrams(words, 3)
    texts = ["".join(map(chr, gram)) for gram in grams]
    assert len(set(texts)) == len(texts)
    found = Counter((int(w), texts[g]) for w, g in zip(word, which))
    assert found == Counter((i, f"  {w} "[end - 2 : end + 1]) for i, w in enumerate(words) for end in range(2, len(w) + 3))


def test_a_word_is_scored_once_however_often_it_comes(monkeypatch):
    scored = []

    def lengths(models, words):
        scored.extend(words)
        return np.array([[len(word), 1.0] for word in words])

    monkeypatch.setattr(CharacterModels, "word_scores", lengths)
    words = WordScores(CharacterModels(3, 0.0, {"a": [], "b": []}))
    texts = [["no", "yes", "no"], [], ["maybe", "yes"]]
    for _ in range(2):
        assert [scores[:, 0].tolist() for scores in words.of(texts)] == [[2, 3, 2], [], [5, 3]]
    assert scored == ["no", "yes", "maybe"]
