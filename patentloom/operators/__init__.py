"""Generic, skew-resistant DataFrame operators: no key or group has to fit in a single task."""
