"""The page table that follows a wiki's dumps."""

from __future__ import annotations

import pytest

from wordspace.sources import fs, versions


def _dump(path, pages) -> str:
    """A made-up dump of (id, text) pages; a page without text lacks the element."""
    body = "".join(
        f"<page><title>P{i}</title><ns>0</ns><id>{i}</id><revision><id>{i}</id>"
        + (f'<text xml:space="preserve">{text}</text>' if text is not None else "")
        + "</revision></page>\n"
        for i, text in pages
    )
    path.write_text(f"<mediawiki>\n{body}</mediawiki>\n", encoding="utf-8")
    return str(path)


OLD = [(1, "a"), (2, "b"), (2, "b"), (3, None), (4, "d"), (5, "e"), (5, "f"), (6, "g")]
NEW = [(2, "b"), (3, "c"), (4, "D"), (5, "f"), (5, "e"), (5, "e"), (6, "g "), (7, None)]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _stored(spark, table):
    return sorted(((r.id, r.revision.text) for r in versions.read_current(spark, table).collect()), key=repr)


def test_update_lists_changes_and_replaces_pages(spark, tmp_path, scratch):
    old, new = _dump(tmp_path / "old.xml", OLD), _dump(tmp_path / "new.xml", NEW)
    assert _rows(versions.update_pages(spark, scratch, old)) == [(i, "added") for i in range(1, 7)]
    assert _stored(spark, scratch) == sorted(OLD, key=repr)
    reading = versions.read_current(spark, scratch)
    changes = [(1, "deleted"), (3, "edited"), (4, "edited"), (6, "edited"), (7, "added")]
    assert _rows(versions.update_pages(spark, scratch, new)) == changes
    assert _stored(spark, scratch) == sorted(NEW, key=repr)
    assert _rows(versions.update_pages(spark, scratch, new)) == []
    # A job that began before the update still sees the version it started on.
    assert reading.count() == len(OLD)


def test_stopped_update_leaves_the_old_table(spark, tmp_path, scratch, monkeypatch):
    versions.update_pages(spark, scratch, _dump(tmp_path / "old.xml", OLD))
    new = _dump(tmp_path / "new.xml", NEW)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(fs, "write_json", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.update_pages(spark, scratch, new)
    assert _stored(spark, scratch) == sorted(OLD, key=repr)
    versions.update_pages(spark, scratch, new)
    assert _stored(spark, scratch) == sorted(NEW, key=repr)


def test_table_without_versions(spark, scratch):
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, scratch)
