"""Object-store settings without secrets.

Readers and writers accept any Hadoop file-system URI (``s3a://``, ``abfss://``,
``gs://``, ``hdfs://``, ``file://``).  Credentials never appear in code: the
settings below select a credential provider, and the deployment (instance
role, web identity, environment of the executors) supplies the keys.
"""

from __future__ import annotations


def object_store_settings(endpoint: str | None = None, provider: str | None = None,
                          path_style: bool = False) -> dict[str, str]:
    """Spark settings for an S3-compatible store, to pass to ``SparkSession.builder.config``.

    Without ``provider`` the connector's own chain reads ambient credentials.
    """
    conf = {"spark.hadoop.fs.s3a.path.style.access": str(path_style).lower()}
    if provider:
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = provider
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return conf
