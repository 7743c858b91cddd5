"""PyArrow file system clients configured from Spark's Hadoop settings."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyarrow import fs

Settings = Mapping[str, str]

_URI = re.compile(
    r"(?P<scheme>[a-zA-Z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)", re.S
)

# Hadoop URI schemes for object stores that have a native Arrow client.
_S3_SCHEMES = ("s3", "s3a", "s3n")
_AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")
_GCS_SCHEMES = ("gs",)


class ParsedUri(NamedTuple):
    """The components of a fully qualified URI."""

    scheme: str
    authority: str
    path: str

    @classmethod
    def of(cls, uri: str) -> ParsedUri:
        parts = _URI.fullmatch(uri)
        if not parts:
            raise ValueError(f"{uri} is not a qualified path")
        return cls(parts["scheme"].lower(), parts["authority"] or "", parts["path"])


def resolve_mounts(uri: str, settings: Settings) -> ParsedUri:
    """Parse a URI, resolving ``viewfs`` paths by longest prefix match in the mount table."""
    scheme, authority, path = parsed_uri = ParsedUri.of(uri)
    if scheme != "viewfs":
        return parsed_uri
    mount_table = f"fs.viewfs.mounttable.{authority or 'default'}"
    link = path
    while link and f"{mount_table}.link.{link}" not in settings:
        link = link.rpartition("/")[0]
    target = settings.get(
        f"{mount_table}.link.{link}" if link else f"{mount_table}.linkFallback"
    )
    if target is None:
        raise FileNotFoundError(f"no mount leads to {uri}")
    return resolve_mounts(target.rstrip("/") + path.removeprefix(link), settings)


def connect(
    scheme: str, authority: str, settings: Settings
) -> tuple[fs.FileSystem, str]:
    """Return a file system client and its path prefix (the bucket or container, if any).

    As in Hadoop, unset options fall back to the host environment. Remote schemes other than the
    supported object stores use ``libhdfs``, which receives all settings.
    """
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    if scheme in _S3_SCHEMES:
        return fs.S3FileSystem(**_s3_options(authority, settings)), authority
    if scheme in _AZURE_SCHEMES:
        container, _, host = authority.partition("@")
        key = settings.get(f"fs.azure.account.key.{host}")
        return fs.AzureFileSystem(host.partition(".")[0], account_key=key), container
    if scheme in _GCS_SCHEMES:
        return fs.GcsFileSystem(project_id=settings.get("fs.gs.project.id")), authority
    return (
        fs.HadoopFileSystem(
            f"{scheme}://{authority}", port=0, extra_conf=dict(settings)
        ),
        "",
    )


def _s3_options(bucket: str, settings: Settings) -> dict[str, str | bool | None]:
    def get_setting(name: str) -> str | None:
        bucket_override = settings.get(f"fs.s3a.bucket.{bucket}.{name}")
        return bucket_override or settings.get(f"fs.s3a.{name}") or None

    endpoint = get_setting("endpoint")
    region = get_setting("endpoint.region")
    return {
        "access_key": get_setting("access.key"),
        "secret_key": get_setting("secret.key"),
        "session_token": get_setting("session.token"),
        "endpoint_override": endpoint,
        "region": region if region or endpoint else fs.resolve_s3_region(bucket),
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        ),
        "force_virtual_addressing": get_setting("path.style.access") != "true",
    }
