"""Helpers for simulating a streaming job crash."""

from __future__ import annotations

from pathlib import Path


def delete_last_commit(state_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the last batch's writes and its commit."""
    commits_dir = state_dir / "query" / "commits"
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
