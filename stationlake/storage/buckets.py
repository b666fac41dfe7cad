"""S3 configuration shared by Spark table writes and Arrow file writes.

Spark's ``fs.s3a.*`` settings are the single source of truth. :class:`Bucket` sets them from an
endpoint and credentials, and :func:`arrow_options` reads them regardless of how they were set.
"""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Bucket:
    """A bucket in an S3-compatible store. TLS is enabled if the endpoint starts with ``https``."""

    endpoint: str
    access_key: str
    secret_key: str = field(repr=False)
    name: str

    def mount(self, spark: SparkSession) -> str:
        """Apply per-bucket S3A settings to the session and return the bucket's root URI."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "connection.ssl.enabled": str(self.endpoint.startswith("https")).lower(),
            "path.style.access": "true",
        }
        for option, value in options.items():
            spark.conf.set(f"fs.s3a.bucket.{self.name}.{option}", value)
        return f"s3a://{self.name}"


def arrow_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert Spark's S3A settings for a bucket into arguments for Arrow's ``S3FileSystem``."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_s3a_option(option: str) -> str:
        return conf.get(f"fs.s3a.bucket.{bucket}.{option}") or conf.get(
            f"fs.s3a.{option}", ""
        )

    scheme, _, address = get_s3a_option("endpoint").rpartition("://")
    ssl_disabled = get_s3a_option("connection.ssl.enabled").lower() == "false"
    options = {
        "endpoint_override": address.rstrip("/"),
        "scheme": scheme or ("http" if ssl_disabled else "https"),
        "region": get_s3a_option("endpoint.region"),
        "access_key": get_s3a_option("access.key"),
        "secret_key": get_s3a_option("secret.key"),
        "session_token": get_s3a_option("session.token"),
    }
    return {name: value for name, value in options.items() if value}
