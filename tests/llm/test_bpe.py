import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm.bpe import BytePairCodec, TokenDecoder
from crosstally.llm.transducer import Merges, Utf8StreamDecoder
from tests.llm.corpus import make_df
from tests.support import records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        if not (
            candidates := [(ranks[pair], i, pair) for i, pair in pairs if pair in ranks]
        ):
            return [ranks[part] for part in parts]
        _, i, pair = min(candidates)
        parts[i : i + 2] = [pair]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        Merges.compile(ranks)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_streaming_utf8_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_multibyte_character_is_emitted_on_its_last_token():
    token_chunks = [[byte] for byte in "a€".encode()]
    assert list(TokenDecoder(BYTE_RANKS).stream(token_chunks)) == ["a", "", "", "€", ""]


def test_invalid_ids_decode_to_replacement_characters(spark):
    df = make_df(spark, [(None,), ([97, None, -5, 999, 0xE2],)], "ids ARRAY<INT>")
    decoded_df = df.select(
        BytePairCodec(spark, Merges.compile(BYTE_RANKS)).decode("ids").alias("text")
    )
    assert [row["text"] for row in records(decoded_df)] == ["", "a" + "\ufffd" * 4]
