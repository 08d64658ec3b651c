"""A 34-row payment file that exercises every edge of the rules.

Made up for the tests: accounts are single letters, and the header's
spacing and case are untidy on purpose.  Row n (1-based, after the header)
gets ``tx_rowid`` n when loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.sources import feed

EDGE_CSV = """step,type, amount ,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest
1,TRANSFER,100.00,A,0,0,D1
2,CASH_OUT,100.00,A,0,0,D2
3,TRANSFER,200000.00,B,0,0,D1
3,TRANSFER,199999.99,C,0,0,D1
4,CASH_OUT,90000.00,D,100000,10000,D3
5,CASH_OUT,110000.00,D,55000,0,D3
6,TRANSFER,5000000.00,E,5000000,0,D1
7,TRANSFER,1.00,F,0,0,D1
8,CASH_OUT,299499.00,F,299499,0,D2
9,TRANSFER,300000.00,G,0,0,D2
10,TRANSFER,200000.00,H,0,0,D2
23,TRANSFER,50.00,I,0,0,D1
24,TRANSFER,50.00,I,0,0,D1
11,PAYMENT,900000.00,A,0,0,M1
11,TRANSFER,0.00,J,0,0,D1
11,TRANSFER,500000.00,J,-10,0,D1
11,TRANSFER,500000.00,J,,0,D1
11,transfer,500000.00,J,0,0,D1
11,TRANSFER,NaN,J,0,0,D1
12,CASH_OUT,89999.00,D,100000,10001,D4
12,TRANSFER,10.00,V,1000,990,D1
13,TRANSFER,10.00,V,990,980,D1
14,TRANSFER,10.00,V,980,970,D1
15,CASH_OUT,10.00,V,970,960,D1
16,CASH_OUT,10.00,V,960,950,D1
23,CASH_OUT,10.00,V,950,940,D1
9,TRANSFER,10.00,W,1000,990,D1
10,TRANSFER,10.00,W,990,980,D1
11,TRANSFER,10.00,W,980,970,D1
12,TRANSFER,10.00,W,970,960,D1
13,TRANSFER,10.00,W,960,950,D1
14,TRANSFER,10.00,W,950,940,D1
30,TRANSFER,250000.00,,0,0,D1
276,TRANSFER,92445516.64,C1715283297,0,0,D9
"""


def edge_lines(spark: SparkSession, text: str = EDGE_CSV, file_name: str = "edge.csv") -> DataFrame:
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def edge_payments(spark: SparkSession) -> DataFrame:
    """The fixture as a payments table: the loaded rows plus the columns the file lacks, as NULL."""
    loaded = feed.load_lines(edge_lines(spark))
    return loaded.select(
        *[
            (F.col(f.name) if f.name in loaded.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.TRANSACTIONS.fields
        ]
    )
