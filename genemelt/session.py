"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Long-format rows take 2-3 bytes each on disk, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job runs in its own application, so per-session class loaders only slow code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Session settings required by Delta Lake. Its JARs must already be installed on the cluster.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


@dataclass(frozen=True)
class ObjectStore:
    """Endpoint and credentials of the S3-compatible store used for ``s3a://`` paths.

    Unset fields fall back to the cluster's Hadoop configuration.
    """

    endpoint: str | None = None
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "ObjectStore":
        """Read the endpoint and credentials from the standard AWS environment variables."""
        return cls(
            environment.get("AWS_ENDPOINT_URL"),
            environment.get("AWS_ACCESS_KEY_ID"),
            environment.get("AWS_SECRET_ACCESS_KEY"),
            environment.get("AWS_SESSION_TOKEN"),
        )

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that configure the S3A file system for this store."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "session.token": self.session_token,
        }
        if self.endpoint:
            # Self-hosted stores have no per-bucket DNS names and often no TLS certificate.
            options["path.style.access"] = "true"
            options["connection.ssl.enabled"] = str(
                not self.endpoint.startswith("http://")
            ).lower()
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in options.items()
            if value
        }


def session_settings(
    store: ObjectStore = ObjectStore(), delta: bool = False
) -> dict[str, str]:
    """Merge the default settings with those for ``store`` and, optionally, Delta Lake."""
    return DEFAULT_SETTINGS | store.settings() | (DELTA_SETTINGS if delta else {})


def build_session(
    app_name: str,
    settings: Mapping[str, str] = DEFAULT_SETTINGS,
    master: str | None = None,
    remote: str | None = None,
) -> SparkSession:
    """Start a session on ``master``, or connect to the Spark Connect server at ``remote``.

    If neither is set, ``spark-submit`` determines the target. ``settings`` are not sent to a
    Spark Connect server, which uses its own storage and cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if remote:
        return builder.remote(remote).getOrCreate()
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings)).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
