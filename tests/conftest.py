import os
import tempfile

import pytest

from aircal.config import build_session


@pytest.fixture(scope="session")
def spark():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", 8, app_name="aircal-tests", checkpoint_dir=os.path.join(base, "checkpoints"),
                      extra={"aircal.output.dir": os.path.join(base, "out")})
    s.conf.set("aircal.output.dir", os.path.join(base, "out"))
    yield s
    s.stop()
