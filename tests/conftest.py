import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from switchboard.session import build_session

    work = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "switchboard-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(work / "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def save(spark, tmp_path_factory):
    """Writes a folder of tables from messages and other rows, all made up."""
    from tests.lines import messages

    def run(texts, **tables):
        folder = tmp_path_factory.mktemp("tables")
        known = {"geography_dim": ([(5, "1", "214555", 1.0, 2.0, "x")], "geo_id int, dial_code string, npanxx string, lat double, lon double, geo_name string"),
                 "customer_dim": ([(1001, 11, "c")], "customer_trunk_id int, cust_id int, trunk_name string"),
                 "vendor_dim": ([(2001, 21, "v"), (2002, 22, "w"), (None, 23, "n")], "vendor_trunk_id int, vend_id int, trunk_name string"),
                 "release_code_dim": ([(16, 1, "q850")], "release_code_number int, rel_code_id int, code_family string"), **tables}
        (messages(spark, texts) if isinstance(texts, list) else texts).write.parquet(f"{folder}/cdr_lines.parquet")
        for name, (rows, schema) in known.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return run
