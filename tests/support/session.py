"""SparkSession setup for the tests."""

from pyspark.sql import SparkSession

from roadledger import settings

# Forces the large-input code paths on small tables: keys are salted and broadcast joins are disabled.
LARGE_INPUT_CONF = {
    settings.HOT_KEY_ROWS.key: "2",
    settings.SMALL_INPUT_BYTES.key: "0",
    settings.BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def local_session() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Fail on implicit cross joins to catch missing join conditions.
        .config("spark.sql.crossJoin.enabled", "false")
        # Use a time zone with daylight saving time, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session
