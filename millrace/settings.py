"""Job configuration loaded from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for an S3-compatible object store. Unset fields fall back to Hadoop defaults."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def spark_conf(self) -> dict[str, str]:
        """Return the Spark configuration for ``s3a://`` paths. TLS is disabled only for ``http://`` endpoints."""
        options = {"access.key": self.access_key, "secret.key": self.secret_key}
        if self.endpoint:
            options["endpoint"] = self.endpoint
            options["path.style.access"] = "true"
            options["connection.ssl.enabled"] = (
                "false" if self.endpoint.startswith("http://") else "true"
            )
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in options.items()
            if value
        }


@dataclass(frozen=True)
class Settings:
    """Job input and output settings, plus the log monitor's socket source and run duration."""

    input_dir: str | None = None
    output_dir: str | None = None
    object_store: ObjectStoreConfig = ObjectStoreConfig()
    log_socket: tuple[str, int] | None = None
    run_seconds: float | None = None
    fare_metrics: str | None = None

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Load settings from the environment variables listed in the README. Raises ``ValueError`` if invalid."""
        get_env = {name: value for name, value in environment.items() if value}.get
        host = get_env("MILLRACE_LOG_HOST")
        port = get_env("MILLRACE_LOG_PORT")
        if bool(host) != bool(port):
            raise ValueError(
                "Set both MILLRACE_LOG_HOST and MILLRACE_LOG_PORT, or neither."
            )
        run_seconds = get_env("MILLRACE_RUN_SECONDS")
        return cls(
            output_dir=get_env("MILLRACE_OUTPUT"),
            input_dir=get_env("MILLRACE_INPUT"),
            object_store=ObjectStoreConfig(
                get_env("AWS_ENDPOINT_URL"),
                get_env("AWS_ACCESS_KEY_ID"),
                get_env("AWS_SECRET_ACCESS_KEY"),
            ),
            log_socket=(host, int(port)) if host else None,
            run_seconds=float(run_seconds) if run_seconds else None,
            fare_metrics=get_env("MILLRACE_FARE_METRICS"),
        )
