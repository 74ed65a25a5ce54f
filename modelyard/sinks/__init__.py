"""Writers that merge rows into stores, shared by batch and streaming jobs."""
