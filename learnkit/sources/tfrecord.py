"""TFRecord files of ``tf.train.Example`` records, as a Spark Python data source.

Writing: each task writes one shard.  A row becomes one Example: integer
columns -> int64 list, float and double columns (and arrays of them) ->
float32 list, strings -> bytes list.  A null value, or an array holding a
null, is an absent feature.  Records are framed as: little-endian uint64
length, masked CRC32C of the length bytes, the payload, masked CRC32C of the
payload.

Reading: one partition per shard; both checksums are verified and features
are decoded against the given schema (floats come back as 32-bit values).

Usage::

    register(spark)
    df.write.format("tfrecord").mode("overwrite").save(path)
    spark.read.format("tfrecord").schema(schema).load(path)
"""

from __future__ import annotations

import struct
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

FORMAT = "tfrecord"

# ----------------------------------------------------------------- CRC32C
_POLY = 0x82F63B78


def _crc_table() -> list[int]:
    table = []
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ _POLY if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _crc_table()


def crc32c(data: bytes) -> int:
    c = 0xFFFFFFFF
    for b in data:
        c = _TABLE[(c ^ b) & 0xFF] ^ (c >> 8)
    return c ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    c = crc32c(data)
    return ((((c >> 15) | (c << 17)) & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_frames(blob: bytes):
    """Yield payloads, verifying both checksums of every record."""
    pos, n = 0, len(blob)
    while pos < n:
        if pos + 12 > n:
            raise ValueError("truncated record header")
        length_bytes = blob[pos : pos + 8]
        (length,) = struct.unpack("<Q", length_bytes)
        (crc_len,) = struct.unpack("<I", blob[pos + 8 : pos + 12])
        if crc_len != masked_crc(length_bytes):
            raise ValueError("length checksum mismatch")
        start = pos + 12
        payload = blob[start : start + length]
        if len(payload) != length or start + length + 4 > n:
            raise ValueError("truncated record")
        (crc_data,) = struct.unpack("<I", blob[start + length : start + length + 4])
        if crc_data != masked_crc(payload):
            raise ValueError("payload checksum mismatch")
        yield payload
        pos = start + length + 4


# ----------------------------------------------------------------- protobuf wire format
def _varint(v: int) -> bytes:
    v &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, wire: int, body: bytes) -> bytes:
    key = _varint((num << 3) | wire)
    if wire == 2:
        return key + _varint(len(body)) + body
    return key + body


def _feature(kind: str, values: list) -> bytes:
    if kind == "bytes":
        inner = b"".join(_field(1, 2, v) for v in values)
        return _field(1, 2, inner)
    if kind == "float":
        packed = struct.pack(f"<{len(values)}f", *values)
        return _field(2, 2, _field(1, 2, packed))
    packed = b"".join(_varint(int(v)) for v in values)
    return _field(3, 2, _field(1, 2, packed))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.ArrayType):
        return _kind(dtype.elementType)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        return "int64"
    return "bytes"


def encode_example(row: dict, schema: T.StructType) -> bytes:
    entries = []
    for f in schema.fields:
        v = row.get(f.name)
        if v is None:
            continue
        values = list(v) if isinstance(f.dataType, T.ArrayType) else [v]
        if any(x is None for x in values):
            continue
        kind = _kind(f.dataType)
        if kind == "bytes":
            values = [x.encode("utf-8") if isinstance(x, str) else bytes(x) for x in values]
        entry = _field(1, 2, f.name.encode("utf-8")) + _field(2, 2, _feature(kind, values))
        entries.append(_field(1, 2, entry))
    features = b"".join(entries)
    return _field(1, 2, features)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift, result = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _messages(buf: bytes):
    """Yield (field number, wire type, value) of a message; value is bytes for
    length-delimited fields and an int for varints."""
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = _read_varint(buf, pos)
        num, wire = key >> 3, key & 7
        if wire == 2:
            ln, pos = _read_varint(buf, pos)
            yield num, wire, buf[pos : pos + ln]
            pos += ln
        elif wire == 0:
            v, pos = _read_varint(buf, pos)
            yield num, wire, v
        elif wire == 5:
            yield num, wire, buf[pos : pos + 4]
            pos += 4
        elif wire == 1:
            yield num, wire, buf[pos : pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wire}")


def decode_example(payload: bytes) -> dict:
    """Feature name -> (kind, list of values)."""
    out = {}
    for num, _, features in _messages(payload):
        if num != 1:
            continue
        for fnum, _, entry in _messages(features):
            if fnum != 1:
                continue
            name, feat = None, b""
            for enum, _, val in _messages(entry):
                if enum == 1:
                    name = val.decode("utf-8")
                elif enum == 2:
                    feat = val
            for knum, _, lst in _messages(feat):
                values: list = []
                for vnum, vwire, val in _messages(lst):
                    if vnum != 1:
                        continue
                    if knum == 1:
                        values.append(val)
                    elif knum == 2:
                        if vwire == 2:
                            values.extend(struct.unpack(f"<{len(val) // 4}f", val))
                        else:
                            values.append(struct.unpack("<f", val)[0])
                    else:
                        if vwire == 2:
                            p = 0
                            while p < len(val):
                                x, p = _read_varint(val, p)
                                values.append(x - (1 << 64) if x >= 1 << 63 else x)
                        else:
                            values.append(val - (1 << 64) if val >= 1 << 63 else val)
                out[name] = ("bytes" if knum == 1 else "float" if knum == 2 else "int64", values)
    return out


def _convert(values: list, dtype: T.DataType):
    if isinstance(dtype, T.ArrayType):
        return [_convert([v], dtype.elementType) for v in values]
    if not values:
        return None
    v = values[0]
    if isinstance(dtype, T.StringType):
        return v.decode("utf-8")
    if isinstance(dtype, T.BinaryType):
        return bytes(v)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(v)
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    return int(v)


# ----------------------------------------------------------------- file system
def _fs(path: str):
    """A pyarrow file system and path for local, HDFS or object-store paths."""
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:"):]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _list_shards(path: str) -> list[str]:
    from pyarrow import fs

    filesystem, base = _fs(path)
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return sorted(i.path for i in infos if i.type == fs.FileType.File and i.base_name.endswith(".tfrecord"))


# ----------------------------------------------------------------- data source
@dataclass
class _Shard(WriterCommitMessage):
    path: str
    records: int


class _ShardPartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class TFRecordWriter(DataSourceWriter):
    def __init__(self, options: dict, schema: T.StructType, overwrite: bool):
        self.path = options["path"]
        self.schema = schema
        self.overwrite = overwrite

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        filesystem, base = _fs(self.path)
        filesystem.create_dir(base, recursive=True)
        name = f"part-{pid:05d}-{uuid.uuid4().hex}.tfrecord"
        tmp = f"{base}/.{name}.inprogress"
        count = 0
        with filesystem.open_output_stream(tmp) as fh:
            for row in iterator:
                fh.write(frame(encode_example(row.asDict(), self.schema)))
                count += 1
        final = f"{base}/{name}"
        filesystem.move(tmp, final)
        return _Shard(final, count)

    def commit(self, messages):
        """On overwrite, drop shards this job did not write (files of earlier runs)."""
        keep = {m.path for m in messages if m is not None}
        if self.overwrite:
            filesystem, _ = _fs(self.path)
            for shard in _list_shards(self.path):
                if shard not in keep:
                    filesystem.delete_file(shard)

    def abort(self, messages):
        filesystem, _ = _fs(self.path)
        for m in messages:
            if m is not None:
                try:
                    filesystem.delete_file(m.path)
                except OSError:
                    pass


class TFRecordReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.schema = schema

    def partitions(self):
        return [_ShardPartition(p) for p in _list_shards(self.path)]

    def read(self, partition):
        filesystem, _ = _fs(self.path)
        with filesystem.open_input_stream(partition.path) as fh:
            blob = fh.read()
        fields = self.schema.fields
        for payload in read_frames(blob):
            ex = decode_example(payload)
            yield tuple(
                _convert(ex[f.name][1], f.dataType) if f.name in ex else None for f in fields
            )


class TFRecordDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("the tfrecord reader needs an explicit schema")

    def reader(self, schema: T.StructType):
        return TFRecordReader(self.options, schema)

    def writer(self, schema: T.StructType, overwrite: bool):
        return TFRecordWriter(self.options, schema, overwrite)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TFRecordDataSource)


def write_tfrecords(df, path: str) -> None:
    register(df.sparkSession)
    df.write.format(FORMAT).mode("overwrite").save(path)


def read_tfrecords(spark: SparkSession, path: str, schema: T.StructType | str):
    register(spark)
    return spark.read.format(FORMAT).schema(schema).load(path)
