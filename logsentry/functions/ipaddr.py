"""IP address canonicalization, classification and range keys.

IPv4 work stays in the JVM (pattern checks and integer arithmetic).  IPv6 text has too
many spellings (zero compression, embedded IPv4, zone ids) for SQL expressions, so it goes
through one vectorized pandas UDF built on Python's ``ipaddress`` module; the UDF only
receives values that contain a colon, every other row passes NULL.

Addresses and networks are keyed by their bit string (32 or 128 characters of 0/1), so
"address inside network" becomes the equi-join ``left(bits, prefix_len) = network_bits``.
"""

from __future__ import annotations

import ipaddress
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsentry.functions.json import strip

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_STRICT = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

# IPv4 ranges that are not public: private, loopback, link-local and reserved blocks.
IPV4_NON_PUBLIC = [
    "0.0.0.0/8", "10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15", "198.51.100.0/24",
    "203.0.113.0/24", "240.0.0.0/4", "255.255.255.255/32",
]
# Addresses inside 192.0.0.0/24 that are nevertheless public.
IPV4_PUBLIC_EXCEPTIONS = ["192.0.0.9", "192.0.0.10"]

# IPv6 is public only inside these blocks ...
IPV6_PUBLIC_BLOCKS = ["2000::/3", "fec0::/10", "ff00::/8"]
# ... and then not inside these ...
IPV6_NON_PUBLIC = ["2001::/23", "2001:db8::/32", "2002::/16"]
# ... except these, which are public again.
IPV6_PUBLIC_EXCEPTIONS = ["2001:1::1/128", "2001:1::2/128", "2001:3::/32", "2001:4:112::/48",
                          "2001:20::/28", "2001:30::/28"]

_V6_PUBLIC = [ipaddress.ip_network(n) for n in IPV6_PUBLIC_BLOCKS]
_V6_NON_PUBLIC = [ipaddress.ip_network(n) for n in IPV6_NON_PUBLIC]
_V6_EXCEPT = [ipaddress.ip_network(n) for n in IPV6_PUBLIC_EXCEPTIONS]

V6_INFO = T.StructType([
    T.StructField("canonical", T.StringType()),
    T.StructField("bits", T.StringType()),
    T.StructField("public", T.BooleanType()),
])


def _v6_info(text: str | None):
    if text is None:
        return None
    try:
        addr = ipaddress.IPv6Address(text)
    except ValueError:
        return ("", None, False)
    plain = ipaddress.IPv6Address(int(addr))
    public = any(plain in n for n in _V6_PUBLIC) and (
        not any(plain in n for n in _V6_NON_PUBLIC) or any(plain in n for n in _V6_EXCEPT))
    return (str(addr), format(int(addr), "0128b"), bool(public))


@F.pandas_udf(V6_INFO)
def ipv6_info(s: pd.Series) -> pd.DataFrame:
    """Canonical text, 128-bit key and public flag of IPv6 strings (NULL passes through)."""
    out = [_v6_info(x) if isinstance(x, str) else None for x in s]
    return pd.DataFrame({
        "canonical": [o[0] if o else None for o in out],
        "bits": [o[1] if o else None for o in out],
        "public": [o[2] if o else None for o in out],
    })


def canonical_ip(raw_ip: Column) -> Column:
    """Valid IPv4 (no leading zeros) or IPv6 in canonical text form, else ''."""
    s = strip(F.coalesce(raw_ip, F.lit("")))
    v6 = ipv6_info(F.when(s.contains(":"), s))
    return F.when(s.rlike(IPV4_STRICT), s).when(s.contains(":"), F.coalesce(v6["canonical"], F.lit(""))).otherwise(F.lit(""))


def ipv4_to_long(ip: Column) -> Column:
    """The address as a number, NULL if it has no four numeric parts."""
    weights = (16777216, 65536, 256, 1)
    # The lambda makes Spark split the text once, not once for each part.
    return F.transform(F.array(F.split(ip, r"\.")), lambda parts: sum(
        (F.get(parts, F.lit(i)).try_cast("bigint") * w for i, w in enumerate(weights)), F.lit(0).cast("bigint")))[0]


def _v4_net(cidr: str):
    n = ipaddress.ip_network(cidr)
    return int(n.network_address), int(n.broadcast_address)


def ipv4_is_public(ip: Column) -> Column:
    def inside(x: Column) -> Column:
        return reduce(lambda a, b: a | b, [x.between(*_v4_net(c)) for c in IPV4_NON_PUBLIC])

    return ~F.transform(F.array(ipv4_to_long(ip)), inside)[0] | ip.isin(*IPV4_PUBLIC_EXCEPTIONS)


def ipv4_bits(ip: Column) -> Column:
    return F.lpad(F.bin(ipv4_to_long(ip)), 32, "0")


def address_info(ip: Column) -> Column:
    """Struct(version, bits, public) of a canonical address ('' gives version 0)."""
    is_v4 = ip.rlike(IPV4_STRICT)
    is_v6 = ip.contains(":")
    v6 = ipv6_info(F.when(is_v6, ip))
    return F.struct(
        F.when(is_v4, F.lit(4)).when(is_v6 & v6["bits"].isNotNull(), F.lit(6)).otherwise(F.lit(0)).alias("version"),
        F.when(is_v4, ipv4_bits(ip)).when(is_v6, v6["bits"]).alias("bits"),
        F.when(is_v4, ipv4_is_public(ip)).when(is_v6, F.coalesce(v6["public"], F.lit(False)))
        .otherwise(F.lit(False)).alias("public"),
    )


CIDR_INFO = T.StructType([
    T.StructField("cidr", T.StringType()),
    T.StructField("ip_version", T.IntegerType()),
    T.StructField("prefix_len", T.IntegerType()),
    T.StructField("bits", T.StringType()),
])


def _cidr_info(text):
    if not isinstance(text, str):
        return None
    try:
        net = ipaddress.ip_network(text.strip(), strict=True)
    except ValueError:
        return None
    width = 32 if net.version == 4 else 128
    bits = format(int(net.network_address), f"0{width}b")[: net.prefixlen]
    return (str(net), net.version, net.prefixlen, bits)


@F.pandas_udf(CIDR_INFO)
def cidr_info(s: pd.Series) -> pd.DataFrame:
    """Strictly parsed network: canonical text, family, prefix length and prefix bits."""
    out = [_cidr_info(x) for x in s]
    return pd.DataFrame({
        "cidr": [o[0] if o else None for o in out],
        "ip_version": [o[1] if o else None for o in out],
        "prefix_len": [o[2] if o else None for o in out],
        "bits": [o[3] if o else None for o in out],
    })
