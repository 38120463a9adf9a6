"""Tests for storage operations, including those specific to certain file systems."""

import gzip

import pytest

from placetag.sources import named_files
from placetag.sources.storage import Storage


@pytest.fixture
def storage(spark):
    return Storage(spark)


@pytest.fixture
def joining_storage(spark):
    """Return a Storage backed by RawLocalFileSystem, which skips checksums and supports concat like HDFS."""
    storage = Storage(spark)
    storage._settings = spark._jvm.org.apache.hadoop.conf.Configuration()
    storage._settings.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    storage._settings.set("fs.file.impl.disable.cache", "true")
    return storage


def test_write_text_overwrites_without_leaving_temp_file(storage, tmp_path):
    for text in ("old", "né"):
        storage.write_text(f"{tmp_path}/new folder/note", text)
    assert storage.read_text(f"{tmp_path}/new folder/note") == "né"
    assert [path.name for path in (tmp_path / "new folder").glob("[!.]*")] == ["note"]


def test_write_text_overwrites_when_plain_rename_fails(storage, tmp_path, monkeypatch):
    class FailingRenameFileSystem:
        def __init__(self, fs):
            self._system = fs

        def __getattr__(self, name):
            return (
                (lambda *paths: False)
                if name == "rename"
                else getattr(self._system, name)
            )

    locate = storage._locate
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda path: (FailingRenameFileSystem(locate(path)[0]), locate(path)[1]),
    )
    (tmp_path / "note").write_text("old")
    storage.write_text(f"{tmp_path}/note", "new")
    assert (tmp_path / "note").read_text() == "new"


def test_move_does_not_overwrite_directory(storage, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "file").write_text("")
    with pytest.raises(IsADirectoryError):
        storage.move(f"{tmp_path}/file", f"{tmp_path}/folder")


def test_failed_write_removes_only_its_staging_directory(storage, tmp_path):
    (tmp_path / "earlier").write_text("")
    with pytest.raises(KeyError), storage.staging(str(tmp_path)) as staging_dir:
        storage.write_text(f"{staging_dir}/half", "")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_files_are_concatenated_natively_when_supported(
    storage, joining_storage, tmp_path
):
    for name in "ab":
        (tmp_path / name).write_text(name)
    assert joining_storage.can_concatenate(
        str(tmp_path)
    ) and not storage.can_concatenate(str(tmp_path))
    joining_storage.concatenate(
        [f"{tmp_path}/a", f"{tmp_path}/b"], f"{tmp_path}/joined"
    )
    assert (tmp_path / "joined").read_text() == "ab"


def test_large_files_with_headers_are_concatenated_natively(
    frame, joining_storage, tmp_path, monkeypatch
):
    monkeypatch.setattr(named_files, "Storage", lambda spark: joining_storage)
    monkeypatch.setattr(named_files, "_SMALL_BYTES", 0)
    monkeypatch.delattr(named_files, "copy_to_offsets")
    named_files.write_single_file(
        frame([(1,), (2,), (3,)], "`a, b` int"), f"{tmp_path}/file.csv"
    )
    assert (tmp_path / "file.csv").read_text() == '"a, b"\n1\n2\n3\n'


def test_first_lines_decodes_utf8_and_strips_bom_in_plain_and_gzip_files(
    storage, tmp_path
):
    content = ("\ufeff" + "é" * 3000 + "\r\nrest").encode()
    (tmp_path / "plain").write_bytes(content)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content))
    assert (
        storage.first_lines([f"{tmp_path}/plain", f"{tmp_path}/packed.gz"])
        == ["é" * 3000 + "\r\n"] * 2
    )
