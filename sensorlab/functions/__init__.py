"""Column-level helpers: repeatable randomness and text-to-number cleaning."""
from sensorlab.functions.randomness import hash_bits, uniform

__all__ = ["hash_bits", "uniform"]
