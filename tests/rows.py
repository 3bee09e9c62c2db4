"""Builders for small corpus tables used by the tests. All values are made up."""

from __future__ import annotations

import hashlib

from droidsift.schema import APP_FILES, PERMISSION_LEVELS, TRACKER_RULES


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def corpus(spark, files, app_id="com.acme.app", version_code=1, version_name="1.0", digest=None):
    """Rows for one release; `files` maps relative paths to text (str) or bytes (blob)."""
    digest = digest or sha(f"{app_id}:{version_code}")
    rows = []
    for path, content in files:
        name = path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1]
        is_text = isinstance(content, str)
        raw = content.encode() if is_text else content
        rows.append(
            (
                app_id,
                version_code,
                version_name,
                digest,
                path,
                name,
                ext,
                content if is_text else None,
                None if is_text else bytearray(content),
                "text" if is_text else "blob",
                hashlib.sha256(raw).hexdigest(),
            )
        )
    return spark.createDataFrame(rows, APP_FILES)


def rules(spark):
    """A small made-up tracker catalogue exercising order, regex and case rules."""
    rows = [
        (0, "AdKit", ["ads.example.com"], ["com.adkit."], "main"),
        (1, "AdKit Video", ["video.ads.example.com"], ["com.adkit.video."], "main"),
        (2, "Metrics", ["m[0-9]+.example.net", "ads.example.com"], ["org.metrics"], "main"),
        (3, "Shouty", ["LOUD.example.org"], [], "main"),
        (4, "Either", None, ["io.foo|io.bar"], "main"),
        (5, "Other", ["example.org"], ["net.other."], "alt"),
    ]
    return spark.createDataFrame(rows, TRACKER_RULES)


def levels(spark):
    rows = [
        ("android.permission.INTERNET", "normal"),
        ("android.permission.CAMERA", "dangerous"),
        ("android.permission.BIND_VPN_SERVICE", "signature"),
    ]
    return spark.createDataFrame(rows, PERMISSION_LEVELS)
