"""Jobs that process stored waveforms."""
