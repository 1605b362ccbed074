"""File formats: LIBSVM and TFRecord round trips, checksums, wire compatibility."""

import struct

import numpy as np
import pytest

from helpers import duck, sf_dir
from learnkit.plans import roundtrips
from learnkit.sources import tfrecord as tfr


def test_libsvm_roundtrip_exact(spark, data_dir):
    got = sorted((r["label"], tuple(r["features"])) for r in roundtrips.libsvm_roundtrip(spark, data_dir).collect())
    rows, _ = duck(
        "SELECT DISTINCT specimen_id, lower(trim(species)) s, sepal_length, sepal_width, petal_length, petal_width "
        "FROM specimens WHERE species IS NOT NULL", data_dir)
    want = []
    for _, s, *m in rows:
        if s in ("vernalis", "montana", "palustris") and all(v is not None and v != -999.0 for v in m):
            want.append((float(["vernalis", "montana", "palustris"].index(s)), tuple(m)))
    assert got == sorted(want)


def test_crc32c_published_vector():
    assert tfr.crc32c(b"123456789") == 0xE3069283


def test_frames_detect_corruption():
    blob = bytearray(tfr.frame(b"hello"))
    assert list(tfr.read_frames(bytes(blob))) == [b"hello"]
    blob[14] ^= 0x01  # flip one payload bit
    with pytest.raises(ValueError):
        list(tfr.read_frames(bytes(blob)))


def _example_class():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    f = descriptor_pb2.FileDescriptorProto(name="example_test.proto", package="t", syntax="proto3")
    L = descriptor_pb2.FieldDescriptorProto
    for name, typ in (("BytesList", L.TYPE_BYTES), ("FloatList", L.TYPE_FLOAT), ("Int64List", L.TYPE_INT64)):
        m = f.message_type.add(name=name)
        m.field.add(name="value", number=1, type=typ, label=L.LABEL_REPEATED)
    feat = f.message_type.add(name="Feature")
    feat.oneof_decl.add(name="kind")
    for i, (n, t) in enumerate((("bytes_list", ".t.BytesList"), ("float_list", ".t.FloatList"), ("int64_list", ".t.Int64List")), 1):
        feat.field.add(name=n, number=i, type=L.TYPE_MESSAGE, type_name=t, label=L.LABEL_OPTIONAL, oneof_index=0)
    feats = f.message_type.add(name="Features")
    entry = feats.nested_type.add(name="FeatureEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=L.TYPE_STRING, label=L.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=L.TYPE_MESSAGE, type_name=".t.Feature", label=L.LABEL_OPTIONAL)
    feats.field.add(name="feature", number=1, type=L.TYPE_MESSAGE, type_name=".t.Features.FeatureEntry", label=L.LABEL_REPEATED)
    ex = f.message_type.add(name="Example")
    ex.field.add(name="features", number=1, type=L.TYPE_MESSAGE, type_name=".t.Features", label=L.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(f)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Example"))


def test_example_encoding_parses_with_protobuf():
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL("id bigint, name string, x double, v array<double>, gone string")
    payload = tfr.encode_example({"id": -5, "name": "naïve", "x": 1.5, "v": [0.1, 2.0], "gone": None}, schema)
    msg = _example_class()()
    msg.ParseFromString(payload)
    feats = msg.features.feature
    assert list(feats["id"].int64_list.value) == [-5]
    assert list(feats["name"].bytes_list.value) == ["naïve".encode()]
    assert list(feats["x"].float_list.value) == [1.5]
    np.testing.assert_allclose(list(feats["v"].float_list.value), [0.1, 2.0], rtol=1e-7)
    assert "gone" not in feats
    back = tfr.decode_example(msg.SerializeToString())
    assert back["id"] == ("int64", [-5])


def test_tfrecord_roundtrip(spark):
    d = sf_dir("odd")
    got = roundtrips.tfrecord_roundtrip(spark, d).collect()
    rows, _ = duck("SELECT specimen_id, species, sepal_length, sepal_width, petal_length, petal_width FROM specimens", d)
    f32 = lambda v: None if v is None else struct.unpack("<f", struct.pack("<f", v))[0]
    want = []
    for sid, sp, *m in rows:
        arr = None if any(v is None for v in m) else tuple(f32(v) for v in m)
        want.append((sid, sp, *[f32(v) for v in m], arr))
    have = [(r["id"], r["species"], r["sepal_length"], r["sepal_width"], r["petal_length"], r["petal_width"],
             None if r["measures"] is None else tuple(r["measures"])) for r in got]
    assert sorted(have, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("job,sql", [
    (roundtrips.libsvm_roundtrip, "specimen_libsvm_roundtrip"),
    (roundtrips.tfrecord_roundtrip, "tfrecord_roundtrip"),
], ids=["libsvm", "tfrecord"])
def test_roundtrips_match_reference_sql(spark, job, sql):
    from helpers import assert_same
    from learnkit.plans.sql import reference_sql

    d = sf_dir("odd")
    rows, _ = duck(reference_sql(sql), d)
    assert_same(job(spark, d), rows, digits=6)


def test_csv_helpers_and_numbered_export(spark, tmp_path):
    from learnkit.sources.formats import export_predictions, read_csv, write_csv

    # Made-up scores for the test.
    df = spark.createDataFrame([(f"r{i:02d}", i % 3) for i in range(25)], "key string, pred int")
    written = export_predictions(df, str(tmp_path / "p"), "pred", order_by=["key"]).collect()
    assert sorted(r["id"] for r in written) == list(range(1, 26))
    by_id = {r["id"]: r["prediction"] for r in written}
    assert [by_id[i + 1] for i in range(25)] == [i % 3 for i in range(25)]
    write_csv(df, str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), header=True).collect()
    assert sorted((r["key"], int(r["pred"])) for r in back) == sorted((f"r{i:02d}", i % 3) for i in range(25))
    typed = read_csv(spark, str(tmp_path / "c"), schema="key string, pred int", header=True).collect()
    assert all(isinstance(r["pred"], int) for r in typed)
