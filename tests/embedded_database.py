"""In-memory Derby substitute for the bank's database, embedded in the test Spark JVM."""

from uuid import uuid4


def create_database(feed_dfs) -> str:
    """Create a database with one table per feed and return its JDBC URL."""
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    for feed, df in feed_dfs.items():
        java_system = df.sparkSession._jvm.System
        java_system.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        source_cols = [name.upper() for name in feed.source_schema.names]
        df = df.select(*feed.schema.names).toDF(*source_cols)
        key_col = source_cols[0]
        # Derby can only sort the key if it is a VARCHAR, but Spark can't write nulls to that type.
        writer = df.dropna(subset=key_col).write.option(
            "createTableColumnTypes", f"{key_col} VARCHAR(99)"
        )
        writer.jdbc(f"{url};create=true", feed.name)
        df.where(f"{key_col} IS NULL").drop(key_col).write.jdbc(
            url, feed.name, "append"
        )
    return url
