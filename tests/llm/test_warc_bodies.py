"""Tests for decoding WARC response bodies. All are synthetic; some are deliberately corrupted."""

import gzip
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from genemelt.llm.warc import read_warc
from genemelt.llm.warc_bodies import BodyDecodeError, decode_body, with_html
from genemelt.llm.warc_records import gzip_record, serialize_message
from tests.llm.corpus import prose

PAGE_HTML = f"<p>Grüße, {prose(0)}"


def chunked(body, size=50):
    chunks = [
        *(body[offset : offset + size] for offset in range(0, len(body), size)),
        b"",
    ]
    return b"".join(b"%x;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


COMPRESSORS = [
    ("gzip", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS)),
    ("zstd", zstandard.compress),
]


@pytest.mark.parametrize("coding, compress", COMPRESSORS)
def test_handles_encoded_and_already_decoded_bodies(coding, compress):
    for body in (
        chunked(compress(PAGE_HTML.encode())),
        compress(PAGE_HTML.encode()),
        PAGE_HTML.encode(),
    ):
        assert decode_body(body, "text/html", coding.upper(), "chunked") == PAGE_HTML


@pytest.mark.parametrize("coding, encode", [*COMPRESSORS, ("chunked", chunked)])
def test_rejects_truncated_body(coding, encode):
    with pytest.raises(BodyDecodeError, match="damaged"):
        decode_body(encode(PAGE_HTML.encode())[:-30], transfer_encoding=coding)


@pytest.mark.parametrize("coding, compress", COMPRESSORS)
def test_rejects_decompression_bomb(coding, compress):
    assert len(decode_body(compress(bytes(1000)), "", coding, max_bytes=1000)) == 1000
    with pytest.raises(BodyDecodeError, match="too_large"):
        decode_body(compress(bytes(1 << 20)), "", coding, max_bytes=1000)


@pytest.mark.parametrize(
    "text, stored_as, content_type",
    [
        ("“é” €", "cp1252", "text/html; Charset=ISO-8859-1"),
        ("<META charset='koi8-r'>мир", "koi8-r", "text/html; charset=nonsense"),
        ("<meta charset=koi8-r>日本語", "shift_jis", 'text/html; charset="Shift_JIS"'),
        ("é😀", "utf-16", "text/html; charset=utf-8"),
        ("é😀", "utf-8-sig", "text/html; charset=latin1"),
        ("é😀", "utf-8", "text/html; charset=hex"),
        ("+2AA-", "utf-8", "text/html; charset=utf-7"),
    ],
)
def test_detects_charset(text, stored_as, content_type):
    assert decode_body(text.encode(stored_as), content_type) == text


@settings(deadline=None)
@given(
    st.sampled_from(
        [b"", b"\x1f\x8b", b"\x78\x9c", zstandard.FRAME_HEADER, b"f" * 16 + b"\r\n"]
    ),
    st.binary(),
    st.lists(st.sampled_from(["gzip", "deflate", "zstd", "chunked", "br"])),
)
def test_arbitrary_bytes_decode_or_raise_known_error(prefix, payload, codings):
    try:
        decode_body(
            prefix + payload, "", ", ".join(codings), max_bytes=1 << 16
        ).encode()
    except BodyDecodeError as error:
        assert str(error) in ("damaged", "too_large", "unknown_coding")


def test_with_html_returns_one_row_per_record(spark, tmp_path):
    def build_record(body, coding):
        headers = {"WARC-Type": "response", "Content-Type": "application/http"}
        return gzip_record(
            headers,
            serialize_message("HTTP/1.1 200 OK", {"Content-Encoding": coding}, body),
            1,
        )

    bodies = [
        (gzip.compress(PAGE_HTML.encode()), "gzip"),
        (b"\xff", None),
        (b"?", "br"),
        (b"", "br"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(build_record(*body) for body in bodies)
    )
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "*", "'kept' AS _struct_0", "1 AS html"
    )
    actual = sorted(with_html(records_df).collect(), key=lambda row: row.offset)
    expected = [
        (PAGE_HTML, None),
        ("\ufffd", None),
        (None, "unknown_coding"),
        ("", None),
    ]
    assert [(row.html, row.problem) for row in actual] == expected
    assert {row["_struct_0"] for row in actual} == {"kept"}
    assert with_html(records_df.limit(0)).isEmpty()
