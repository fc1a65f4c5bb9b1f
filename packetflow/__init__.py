"""packetflow: network capture analytics on Spark.

Frames are decoded into packets, packets are grouped into bidirectional
flows, and flows and packets feed lifecycle, feature, traffic and capture
health reports, in batch and as Structured Streaming queries.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (the pcap cutter, the flow duration
# walk, stream state) are shipped by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
