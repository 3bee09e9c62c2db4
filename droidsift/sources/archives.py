"""Raw package archives (ZIP) expanded into member rows.

An archive's directory is read first. It says where each member lies, so receipts and
profiles need no member, and for unpacking Spark cuts the packed members out of the archive
and deals them over tasks. A task unpacks one member at a time, however many its archive has.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.functions.paths import path_extension

# Member bytes that a task gathers before it hands them on; a larger member goes alone.
BATCH_BYTES = 16 << 20

_MEMBER = "struct<name:string,method:int,start:long,packed:long,length:long,crc:long>"
_ARROW_MEMBERS = pa.list_(
    pa.struct(
        [("name", pa.string()), ("method", pa.int32()), ("start", pa.int64()), ("packed", pa.int64()), ("length", pa.int64()), ("crc", pa.int64())]
    )
)

# The fixed part of a member's own header, which ends with the lengths of its name and extra field.
_HEADER = struct.Struct("<4s22xHH")


def archive_directory(content: bytes | None) -> list[dict] | None:
    """Name, place and size of every member of an archive that isn't a folder.

    None if the content is not a whole ZIP archive: empty, cut off, something else, or with
    members that it doesn't hold in full or that are encrypted.
    """
    members = []
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            for entry in archive.infolist():
                mark, name_length, extra_length = _HEADER.unpack_from(content, entry.header_offset)
                start = entry.header_offset + _HEADER.size + name_length + extra_length
                if mark != b"PK\x03\x04" or start + entry.compress_size > len(content) or entry.flag_bits & 1:
                    return None
                if entry.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
                    return None
                if not entry.is_dir():
                    members.append(
                        {"name": entry.filename, "method": entry.compress_type, "start": start, "packed": entry.compress_size,
                         "length": entry.file_size, "crc": entry.CRC}
                    )
    except (zipfile.BadZipFile, struct.error, ValueError, EOFError, NotImplementedError):
        return None
    return members


def _directories(contents: pa.Array) -> pa.Array:
    return pa.array([archive_directory(content.as_py()) for content in contents], _ARROW_MEMBERS)


def with_directory(archives: DataFrame) -> DataFrame:
    """archive_path, archive_sha256, content and members; members is null for an unreadable archive."""
    directories = F.arrow_udf(_directories, f"array<{_MEMBER}>")
    return archives.select(
        F.col("file_path").alias("archive_path"),
        F.sha2("content", 256).alias("archive_sha256"),
        "content",
        directories("content").alias("members"),
    )


def unpack_member(packed: bytes, method: int, crc: int) -> bytes | None:
    """A member's bytes; None if they are damaged."""
    try:
        data = packed if method == zipfile.ZIP_STORED else zlib.decompress(packed, -zlib.MAX_WBITS)
    except zlib.error:
        return None
    return data if zlib.crc32(data) == crc else None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, first, size = [], 0, 0
        for at in range(batch.num_rows):
            contents.append(unpack_member(*(batch.column(name)[at].as_py() for name in ("bytes", "method", "crc"))))
            size += len(contents[-1] or b"")
            if size >= BATCH_BYTES or at == batch.num_rows - 1:
                part = batch.select(["archive_path", "archive_sha256", "name"]).slice(first, len(contents))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], [*part.schema.names, "content"])
                contents, first, size = [], at + 1, 0


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Members of readable archives: path, name, extension, bytes, length and digest.

    Rows that repeat a file_path count once. Unreadable archives give no rows; their receipts
    say so. A member whose data are damaged has null content, length and digest.
    """
    cut = F.transform(
        "members",
        lambda m, at: F.struct(
            at.alias("at"), m["name"].alias("name"), m["method"].alias("method"), m["crc"].alias("crc"),
            F.substring("content", (m["start"] + 1).cast("int"), m["packed"].cast("int")).alias("bytes"),
        ),
    )
    packed = with_directory(archives).select("archive_path", "archive_sha256", F.explode(cut).alias("m")).select("archive_path", "archive_sha256", "m.*")
    # This also deals the members of each archive over all tasks.
    once = packed.dropDuplicates(["archive_path", "at"])
    members = once.mapInArrow(_unpack, "archive_path string, archive_sha256 string, name string, content binary")
    filename = F.substring_index("name", "/", -1)
    return members.select(
        "archive_path",
        "archive_sha256",
        F.concat(F.lit("/"), "name").alias("member_path"),
        filename.alias("filename"),
        path_extension(filename).alias("extension"),
        F.length("content").cast("long").alias("length"),
        "content",
        F.sha2("content", 256).alias("file_sha256"),
    )


def archive_receipts(archives: DataFrame) -> DataFrame:
    """One receipt per archive: digest, short digest, status, member count, manifest flag."""
    at_root = F.exists("members", lambda m: m["name"] == "AndroidManifest.xml")
    return with_directory(archives).select(
        "archive_path",
        "archive_sha256",
        F.substring("archive_sha256", 1, 12).alias("digest_prefix"),
        F.when(F.col("members").isNotNull(), "unpacked").otherwise("unreadable").alias("status"),
        F.when(F.col("members").isNotNull(), F.size("members")).cast("long").alias("member_count"),
        at_root.alias("has_manifest"),
    ).dropDuplicates(["archive_path"])


def listed_members(archives: DataFrame) -> DataFrame:
    """(archive_path, member_path, length) of readable archives, from their directories."""
    listed = with_directory(archives).dropDuplicates(["archive_path"]).select("archive_path", F.explode("members").alias("m"))
    return listed.select("archive_path", F.concat(F.lit("/"), "m.name").alias("member_path"), "m.length")


def archive_member_profile(members: DataFrame) -> DataFrame:
    """Per archive with members: count, root `classes*.dex` count, signature flag, bytes."""
    return members.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count(F.when(F.col("member_path").rlike(r"^/classes[^/]*\.dex$"), 1)).alias("n_dex"),
        F.bool_or(F.col("member_path").rlike(r"^/META-INF/.*\.(RSA|DSA|EC)$")).alias("has_signature"),
        F.sum("length").cast("long").alias("uncompressed_bytes"),
    )
