"""Null spellings, type inference and staging round trips on hand-written objects."""

import os

from landfall.operators.schema import infer_types
from landfall.sources.csv import normalize_nulls, read_csv_object

# Made-up object: null spellings in numeric and text columns, booleans in mixed case.
NULLS_CSV = """k,n,x,flag,day,note
1,5,1.5,True,2024-01-02,a
2,NA,2,false,2024-01-03,null
3,,n/a,TRUE,2024-01-04,None
"""


def _object(root, bucket, key, text):
    os.makedirs(os.path.join(root, bucket), exist_ok=True)
    with open(os.path.join(root, bucket, key), "w", newline="") as f:
        f.write(text)


def test_null_tokens_and_inference(spark, work):
    _object(work, "b", "o.csv", NULLS_CSV)
    df = normalize_nulls(read_csv_object(spark, work, "b", "o.csv"))
    assert infer_types(df) == {"k": "bigint", "n": "bigint", "x": "double", "flag": "boolean",
                               "day": "string", "note": "string"}
    rows = {r.k: r for r in df.collect()}
    assert rows["2"].n is None and rows["3"].n is None and rows["3"].x is None
    assert rows["2"].note is None and rows["3"].note is None
