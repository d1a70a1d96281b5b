import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

SOURCE_TABLES = ["market_orders", "market_customers", "order_items", "order_reviews", "market_sellers",
                 "market_products", "category_translation"]


@pytest.fixture(scope="session")
def spark():
    from parcelscope.session import build_session

    s = build_session("local[8]", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s.sparkContext.setLogLevel("FATAL")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
