"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import duckdb
import pandas as pd

TABLES = ["purchases", "purchase_batches", "outlets", "products", "pair_files", "score_requests"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        kind = str(df[c].dtype)
        if kind == "boolean" or kind == "bool":
            df[c] = df[c].astype(object)
        elif df[c].dtype.kind in "iuf" or kind.startswith(("Int", "Float", "UInt")):
            df[c] = df[c].astype("float64").round(6)
        elif df[c].dtype.kind == "M":
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    out = df.astype(str).replace({"<NA>": "None", "nan": "None", "NaT": "None"})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = normalise(got), normalise(want)
    assert a.shape == b.shape, (a.shape, b.shape)
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty, bad.head(10).to_string()
