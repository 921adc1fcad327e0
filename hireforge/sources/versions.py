"""Version directories of an unpartitioned table.

<root>/v00000000                         initial data, before the first replacement
<root>/v00000001-<random>/_progress.json one per replacement; committed once this file exists
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from hireforge.sources.files import OwnedFolder, StoragePath

FIRST_VERSION = "v00000000"

_VERSION_NAME = re.compile(rf"{FIRST_VERSION}|v[0-9]{{8}}-[0-9a-f]{{32}}")
_PROGRESS_FILE = "_progress.json"


def is_version(name: str) -> bool:
    """Return whether `name` is a version directory name."""
    return _VERSION_NAME.fullmatch(name) is not None


def get_current_version(root: StoragePath) -> StoragePath:
    """Return the latest committed version."""
    for name in reversed(root.names()):
        if is_version(name) and (root / name / _PROGRESS_FILE).exists():
            return root / name
    return root / FIRST_VERSION


def list_superseded_versions(root: StoragePath) -> list[StoragePath]:
    """List versions older than the current one, which the table no longer needs."""
    current_name = get_current_version(root).name
    return [
        root / name for name in root.names() if is_version(name) and name < current_name
    ]


def begin_version(root: StoragePath, after: str) -> OwnedFolder:
    """Create an empty directory for the version following the one named `after`."""
    previous_number = int(after.removeprefix("v").partition("-")[0])
    return OwnedFolder(root, f"v{previous_number + 1:08d}")


def finish_version(version: StoragePath, progress: Mapping[str, object]) -> None:
    """Commit a fully written version by saving its progress metadata."""
    (version / _PROGRESS_FILE).write_text(json.dumps(progress))


def read_progress(version: StoragePath) -> dict:
    """Read a version's progress metadata. It is empty for the initial version."""
    progress_file = version / _PROGRESS_FILE
    return json.loads(progress_file.read_text()) if progress_file.exists() else {}
