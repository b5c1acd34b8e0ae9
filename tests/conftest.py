import os
import random
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from patronlens.session import build_session
from tests import made_up
from tests.support import Dataset, assert_scalable_plan, write_tables

# Simulate large-scale execution on a few thousand rows: several tasks per stage, several Arrow
# batches per task and no broadcast joins. The time zone has daylight saving gaps at midnight.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.patronlens.broadcastBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler, and Hadoop spawns a process
# for every local file that it writes.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    JAVA_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "200",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("patronlens tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    session = spark.newSession()
    for name, value in MULTI_PARTITION_CONF.items():
        session.conf.set(name, value)

    def write_with_plan_check(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        """Check the physical plan before writing, since most of a job's work goes into intermediate tables."""
        if writer._spark is session:
            assert_scalable_plan(
                writer._df._jdf.queryExecution().sparkPlan().toString()
            )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield session


@pytest.fixture
def forgetful(scattered):
    """Yield a session that simulates executor loss by dropping shuffle output at random intervals."""
    spark_env = scattered._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(random.uniform(0.2, 2.5)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield scattered
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, spark, scattered, tmp_path_factory):
    pool = ThreadPoolExecutor(max_workers=5)

    def load_dataset(session, data_dir):
        return Dataset(session, data_dir, tmp_path_factory.mktemp("output"), pool)

    def build_dataset(session, tables):
        return load_dataset(
            session, write_tables(tmp_path_factory.mktemp("data"), tables)
        )

    yield {
        "sample": load_dataset(spark, data_root / "sf0.01"),
        "awkward": build_dataset(scattered, made_up.edge_case_tables()),
        "lone": build_dataset(spark, made_up.single_customer_tables()),
        "empty": build_dataset(spark, {}),
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward", "lone", "empty"])
def dataset(request, datasets):
    return datasets[request.param]


@pytest.fixture(params=["sample", "awkward"])
def populated(request, datasets):
    return datasets[request.param]


@pytest.fixture
def sample(datasets):
    return datasets["sample"]


@pytest.fixture
def awkward(datasets):
    return datasets["awkward"]
