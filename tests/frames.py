"""Hand-encoded frames used by the decode tests, with zero checksums."""

TCP = "4500002800010000400600000a0000010a000002d431005000000000000000005002200000000000"
UDP = "4500001f0001000080110000c0a8010ac0a80114cf080035000b0000646e73"
ICMP = "4500001c000100003601000008080808010101010800000000000000"
IPV6_TCP = ("600000000014064020010db800000000000000000000000120010db8000000000000000000000002"
            "9c4001bb00000000000000005010ffff00000000")
ETHERNET_NON_IP = "ffffffffffff00112233445588b568656c6c6f"
OSPF = "4500001500010000105900000a0000010a00000278"

ETH_HEADER_IPV4 = "0000000000020000000000010800"
ETH_HEADER_VLAN_IPV4 = "00000000000200000000000181000064" + "0800"
ETH_HEADER_QINQ_IPV4 = "000000000002000000000001" + "88a80064" + "81000065" + "0800"
LOOPBACK_LE_IPV4 = "02000000"
LOOPBACK_LE_IPV6 = "1e000000"
SLL_IPV4 = "00000001000600000000000000000800"
