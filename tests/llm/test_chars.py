import numpy as np
import pyarrow as pa

from crosstally.llm.chars import CodePointBuffer, SpanHasher, chunks


def hash_words(*texts: str) -> list[int]:
    chars = CodePointBuffer(texts)
    words = chars.runs(~chars.map(str.isspace))
    return SpanHasher(chars.lower()).of(words.start, words.end).tolist()


def test_chunks_keep_texts_whole_and_in_order():
    result = list(chunks(pa.array(["aaaa", None, "b" * 50, "c", "d"]), size=8))
    assert len(result) > 1
    assert sum(result, []) == ["aaaa", "", "b" * 50, "c", "d"]
    assert list(chunks(pa.array([], pa.string()))) == [[]]


def test_hash_depends_on_content_not_position():
    assert hash_words("one Two", "two")[1:] == hash_words("TWO") * 2
    assert len(set(hash_words("a a\0 \0a ab ba"))) == 5


def test_thue_morse_words_do_not_collide():
    bits = np.bitwise_count(np.arange(4096)) % 2
    first, second = ("".join(letters[bit] for bit in bits) for letters in ("ab", "ba"))
    assert len(set(hash_words(first, second))) == 2
