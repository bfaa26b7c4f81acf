"""The exchange log's 85 fields: names and storage types in their fixed order."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the 85-column exchange log, in line order, with their stored types.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_FIELDS]

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in AD_LOG_FIELDS])

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("line", T.StringType(), True),
])
