"""Where jobs may keep shared files."""

from __future__ import annotations

import pytest

from reelhouse.session import refuse_local_folder


def test_local_folders_are_for_one_machine_only():
    for path in ("/data/wh", "file:/data/wh", "wh"):
        refuse_local_folder("local[8]", path)
        for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
            with pytest.raises(ValueError):
                refuse_local_folder(master, path)
    refuse_local_folder("yarn", "s3a://bucket/wh")
