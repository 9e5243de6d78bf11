from tauline.cli import main

main()
