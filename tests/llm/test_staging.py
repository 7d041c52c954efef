"""Test that Spark file paths resolve to locations that tasks can open."""

import pytest

from wardlens.llm.staging import arrow_uri, resolve_filesystem


# The bucket and host names are fictitious.
@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("/shared/a b", "/shared/a b"),
        ("s3a://bucket/100% done", "s3://bucket/100%25%20done"),
        ("hdfs://names.test:8020/s3a:/x", "hdfs://names.test:8020/s3a:/x"),
    ],
)
def test_converts_locations_to_arrow_uris(location, uri):
    assert arrow_uri(location) == uri


def test_resolves_filename_with_special_characters(tmp_path):
    (tmp_path / "a b%20#é").write_bytes(b"content")
    filesystem, path = resolve_filesystem(f"file:{tmp_path}/a b%20#é")
    assert filesystem.open_input_stream(path).read() == b"content"
