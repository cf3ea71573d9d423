import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from periodica.session import local_session

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(cores=8, app="periodica-tests", checkpoint=ckpt)
    yield session
    session.stop()
