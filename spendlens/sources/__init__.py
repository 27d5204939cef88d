"""Sources and sinks: log readers with declared schemas, stored rollups, the resumable rollup store and result exports."""
