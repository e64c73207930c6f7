"""Shop user acquisition through street promoters and tracked installs."""
